SELECT count(*) FILTER (fare_amount IS NULL) AS fare_amount,
       count(*) FILTER (tpep_pickup_datetime IS NULL) AS tpep_pickup_datetime,
       count(*) FILTER (trip_distance IS NULL) AS trip_distance,
       count(*) FILTER (passenger_count IS NULL) AS passenger_count
FROM raw_trips
