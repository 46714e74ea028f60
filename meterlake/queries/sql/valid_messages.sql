-- uses: stream_feed_parse
SELECT * FROM stream_feed_parse
WHERE fare_amount > 0 AND trip_distance >= 0 AND tpep_pickup_datetime <= TIMESTAMP '2025-01-01'
  AND tpep_dropoff_datetime > tpep_pickup_datetime AND passenger_count BETWEEN 1 AND 8
