-- uses: judged_trips
SELECT source_year, source_month,
       count(*) AS bronze_rows,
       count(*) FILTER (failures[1] = 'negative_fares') AS negative_fares,
       count(*) FILTER (failures[1] = 'negative_distance') AS negative_distance,
       count(*) FILTER (failures[1] = 'invalid_pickup_time') AS invalid_pickup_time,
       count(*) FILTER (failures[1] = 'dropoff_before_pickup') AS dropoff_before_pickup,
       count(*) FILTER (failures[1] = 'invalid_passengers') AS invalid_passengers,
       count(failures[1]) AS total_removed,
       count(valid_key) - count(DISTINCT valid_key) AS duplicates_removed,
       count(DISTINCT valid_key) AS silver_rows,
       bronze_rows - silver_rows AS rows_removed,
       round((100 * rows_removed / bronze_rows)::DECIMAL(30, 10), 2)::DOUBLE AS removal_rate_pct
FROM (
    SELECT *, if(len(failures) = 0, (vendor_id, tpep_pickup_datetime), NULL) AS valid_key
    FROM judged_trips
)
GROUP BY source_year, source_month
