-- uses: silver_clean
-- The row of nulls keeps both columns in the result when there are no trips.
SELECT unnest(['trip_duration_minutes', 'fare_per_mile']) AS column_name,
       unnest([trip_duration_minutes, if(is_outlier, NULL, fare_per_mile)]) AS x
FROM (SELECT * FROM silver_clean UNION ALL BY NAME SELECT NULL AS fare_per_mile)
