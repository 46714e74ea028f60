-- uses: regular_trips
SELECT pickup_location_id, dropoff_location_id, count(*) AS approx_trips,
       sum(count(*)) OVER ()::BIGINT AS total_trips
FROM regular_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY approx_trips >= 0.002 * total_trips
