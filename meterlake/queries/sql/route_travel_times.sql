-- uses: regular_trips
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
       list_sort(list(trip_duration_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes,
       60 * sum(trip_distance) / nullif(sum(trip_duration_minutes), 0) AS speed_mph
FROM regular_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
