-- uses: pulls, corrections
SELECT * FROM pulls UNION ALL BY NAME SELECT * FROM corrections
