-- uses: silver
SELECT * FROM silver
