-- uses: gold_daily_revenue, corrected_trips
WITH refreshed AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n,
           round(sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(30, 10))), 2) AS revenue
    FROM corrected_trips
    WHERE fare_amount <= 500
    GROUP BY ALL
)
SELECT pickup_date, coalesce(total_trips, 0) AS trips_before, coalesce(n, 0) AS trips_after,
       total_revenue AS revenue_before, revenue::DOUBLE AS revenue_after,
       (coalesce(revenue, 0) - coalesce(total_revenue::DECIMAL(30, 2), 0))::DOUBLE AS revenue_change
FROM gold_daily_revenue FULL JOIN refreshed USING (pickup_date)
