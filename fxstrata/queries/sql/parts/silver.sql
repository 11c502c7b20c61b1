-- uses: silver_of_pulls
SELECT * FROM silver_of_pulls
