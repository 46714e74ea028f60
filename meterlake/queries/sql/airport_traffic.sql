-- uses: regular_trips
SELECT location_id, direction, hour_of_day, zone_name, count(*) AS trips,
       round(avg(fare)::DECIMAL(30, 10), 2)::DOUBLE AS avg_fare,
       round(avg(duration)::DECIMAL(30, 10), 2)::DOUBLE AS avg_duration
FROM (
    SELECT pickup_location_id, 'from', pickup_hour, fare, duration FROM regular_trips
    UNION ALL
    SELECT dropoff_location_id, 'to', hour(tpep_dropoff_datetime)::INTEGER, fare, duration
    FROM regular_trips
) AS ends (location_id, direction, hour_of_day, fare, duration)
JOIN zones USING (location_id)
WHERE service_zone = 'Airport'
GROUP BY location_id, direction, hour_of_day, zone_name
