-- uses: gold_daily_revenue
SELECT pickup_date, total_trips, total_revenue,
       round((avg(total_revenue::DECIMAL(30, 2)) OVER (ORDER BY pickup_date ROWS 6 PRECEDING))
             ::DECIMAL(30, 6), 2)::DOUBLE AS revenue_7day_avg
FROM gold_daily_revenue
