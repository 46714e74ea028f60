-- uses: gold_daily_revenue
SELECT * FROM gold_daily_revenue
