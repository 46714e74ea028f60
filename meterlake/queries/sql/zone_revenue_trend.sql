-- uses: regular_trips
WITH monthly AS (
    SELECT pickup_location_id, pickup_year, pickup_month, pickup_year * 12 + pickup_month AS step,
           count(*) AS trips, round(coalesce(sum(total), 0), 2) AS amount
    FROM regular_trips
    GROUP BY ALL
)
SELECT pickup_location_id, pickup_year, pickup_month, trips, amount::DOUBLE AS revenue,
       (sum(amount) OVER history)::DOUBLE AS running_revenue,
       CASE WHEN lag(step) OVER history = step - 1
            THEN (revenue - lag(revenue) OVER history) / nullif(lag(revenue) OVER history, 0)
       END AS growth,
       rank() OVER (PARTITION BY step ORDER BY amount DESC)::INTEGER AS revenue_rank
FROM monthly
WINDOW history AS (PARTITION BY pickup_location_id ORDER BY step)
