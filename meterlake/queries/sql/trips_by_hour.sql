-- uses: silver_clean
SELECT pickup_hour, count(*) AS trip_count FROM silver_clean GROUP BY pickup_hour
