-- uses: gold_aggregated_rates
SELECT * FROM gold_aggregated_rates QUALIFY date = max(date) OVER ()
