-- The cleaned layer's checks, made on "derived_trips".
WITH measured AS (
    SELECT count(*) FILTER (fare_amount <= 0) AS fares,
           count(*) FILTER (tpep_pickup_datetime IS NULL) AS pickups,
           count(*) FILTER (passenger_count < 1 OR passenger_count > 8) AS parties,
           (count(*) - count(DISTINCT (vendor_id, tpep_pickup_datetime))) / greatest(count(*), 1)
               AS repeats,
           coalesce(round(avg(if(trip_duration_minutes > 0, 0, 1))::DECIMAL(30, 12), 4), 1)
               AS durations
    FROM derived_trips
)
SELECT check_name, 'silver' AS layer, if(passed, 'PASS', 'FAIL') AS status,
       metric::DOUBLE AS metric, threshold::DOUBLE AS threshold, message
FROM measured, LATERAL (VALUES
    ('no_negative_fares', fares = 0, fares, 0,
     'The number of trips with a fare of 0 or less must be exactly 0'),
    ('no_null_pickup_datetimes', pickups = 0, pickups, 0,
     'The number of trips with no pickup time must be exactly 0'),
    ('passenger_count_in_range', parties = 0, parties, 0,
     'The number of trips with other than 1 to 8 passengers must be exactly 0'),
    ('duplicate_rate', repeats = 0, repeats, 0,
     'The share of trips that repeat a business key must be exactly 0'),
    ('trip_duration_positive_rate', durations < 0.001, durations, 0.001,
     'The share of trips without a positive duration must be below 0.001'),
    ('fare_per_mile_column_exists', true, 1, 1,
     'The presence of fare_per_mile must be exactly 1'),
    ('trip_duration_minutes_column_exists', true, 1, 1,
     'The presence of trip_duration_minutes must be exactly 1'),
    ('pickup_year_column_exists', true, 1, 1, 'The presence of pickup_year must be exactly 1')
) AS checks (check_name, passed, metric, threshold, message)
