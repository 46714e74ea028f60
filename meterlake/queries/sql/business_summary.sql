-- uses: gold_daily_revenue, gold_hourly_patterns, gold_payment_analysis, gold_distance_bands
WITH payment AS (
    SELECT * FROM gold_payment_analysis
    ORDER BY trip_count DESC, payment_type_label NULLS FIRST LIMIT 1
), peak AS (
    SELECT * FROM gold_hourly_patterns ORDER BY total_trips DESC, pickup_dow, pickup_hour LIMIT 1
)
SELECT coalesce(sum(total_trips), 0)::BIGINT AS total_trips,
       sum(total_revenue::DECIMAL(30, 2))::DOUBLE AS total_revenue,
       round(avg(total_revenue::DECIMAL(30, 2))::DECIMAL(30, 7), 2)::DOUBLE AS avg_daily_revenue,
       round(avg(avg_fare)::DECIMAL(30, 10), 2)::DOUBLE AS avg_fare,
       round(avg(avg_distance_miles)::DECIMAL(30, 10), 2)::DOUBLE AS avg_distance_miles,
       (SELECT payment_type_label FROM payment) AS top_payment,
       (SELECT share_of_trips_pct FROM payment) AS top_payment_pct,
       (SELECT day_of_week_label FROM peak) AS peak_day,
       (SELECT pickup_hour FROM peak) AS peak_hour,
       coalesce((SELECT share_pct FROM gold_distance_bands WHERE distance_band = '< 1 mile'), 0)
           AS short_trip_pct
FROM gold_daily_revenue
