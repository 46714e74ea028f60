-- uses: regular_trips
SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count,
       round(avg(fare)::DECIMAL(30, 10), 2)::DOUBLE AS avg_fare,
       round(avg(miles)::DECIMAL(30, 10), 2)::DOUBLE AS avg_distance,
       round(avg(tip)::DECIMAL(30, 10), 2)::DOUBLE AS avg_tip
FROM regular_trips
GROUP BY pickup_location_id, dropoff_location_id
ORDER BY trip_count DESC, pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST
LIMIT 50
