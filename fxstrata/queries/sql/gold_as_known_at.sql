-- uses: metrics_of_silver_of_early_pulls
SELECT * FROM metrics_of_silver_of_early_pulls
