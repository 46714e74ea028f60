-- uses: typed_trips
-- Typed rows with the list of rules they fail, in order.
SELECT *, list_filter([
    if(fare_amount > 0, NULL, 'negative_fares'),
    if(trip_distance >= 0, NULL, 'negative_distance'),
    if(tpep_pickup_datetime <= TIMESTAMP '2025-01-01', NULL, 'invalid_pickup_time'),
    if(tpep_dropoff_datetime > tpep_pickup_datetime, NULL, 'dropoff_before_pickup'),
    if(passenger_count BETWEEN 1 AND 8, NULL, 'invalid_passengers')
], lambda reason: reason IS NOT NULL) AS failures
FROM typed_trips
