-- The rows and trips that each aggregate table of "counted_trips" has.
WITH sizes AS (
    SELECT 'daily_revenue' AS table_name, count(*) AS n FROM counted_trips GROUP BY pickup_date
    UNION ALL
    SELECT 'hourly_patterns', count(*) FROM counted_trips GROUP BY pickup_hour, pickup_dow
    UNION ALL
    SELECT 'payment_analysis', count(*) FROM counted_trips GROUP BY payment_type_label
    UNION ALL
    SELECT 'distance_bands', count(*) FROM counted_trips GROUP BY distance_band
    UNION ALL
    (SELECT 'top_routes', count(*) FROM counted_trips
     GROUP BY pickup_location_id, dropoff_location_id ORDER BY count(*) DESC LIMIT 50)
)
SELECT table_name, count(n) AS row_count, coalesce(sum(n), 0)::BIGINT AS trip_count
FROM (VALUES ('daily_revenue'), ('hourly_patterns'), ('payment_analysis'), ('top_routes'),
             ('distance_bands')) AS all_tables (table_name)
LEFT JOIN sizes USING (table_name)
GROUP BY table_name
