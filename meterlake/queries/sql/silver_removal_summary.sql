-- uses: kept_trips
SELECT count(*) AS bronze_rows,
       count(*) FILTER (failures[1] = 'negative_fares') AS negative_fares,
       count(*) FILTER (failures[1] = 'negative_distance') AS negative_distance,
       count(*) FILTER (failures[1] = 'invalid_pickup_time') AS invalid_pickup_time,
       count(*) FILTER (failures[1] = 'dropoff_before_pickup') AS dropoff_before_pickup,
       count(*) FILTER (failures[1] = 'invalid_passengers') AS invalid_passengers,
       count(failures[1]) AS total_removed,
       (SELECT count(*) FROM ordered_trips WHERE place > 1) AS duplicates_removed,
       (SELECT count(*) FROM kept_trips) AS silver_rows,
       count(*) - (SELECT count(*) FROM kept_trips) AS rows_removed,
       round((100 - 100 * (SELECT count(*) FROM kept_trips) / nullif(count(*), 0))
             ::DECIMAL(30, 10), 2)::DOUBLE AS removal_rate_pct
FROM judged_trips
