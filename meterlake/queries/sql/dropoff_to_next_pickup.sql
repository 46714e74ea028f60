-- uses: regular_trips
WITH waits AS (
    SELECT ended.dropoff_location_id, hour(ended.tpep_dropoff_datetime)::INTEGER AS dropoff_hour,
           (epoch_us(begun.tpep_pickup_datetime) - epoch_us(ended.tpep_dropoff_datetime)) / 1e6
               AS wait
    FROM regular_trips AS ended
    ASOF LEFT JOIN regular_trips AS begun
        ON begun.pickup_location_id = ended.dropoff_location_id
       AND ended.tpep_dropoff_datetime <= begun.tpep_pickup_datetime
    WHERE ended.dropoff_location_id IS NOT NULL
)
SELECT dropoff_location_id, dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (wait <= 3600) AS matched_dropoffs,
       avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
