-- uses: regular_trips
WITH leaving AS (
    SELECT pickup_location_id AS location_id, pickup_hour AS hour_of_day, count(*) AS n
    FROM regular_trips GROUP BY ALL
), coming AS (
    SELECT dropoff_location_id AS location_id, hour(tpep_dropoff_datetime)::INTEGER AS hour_of_day,
           count(*) AS n
    FROM regular_trips GROUP BY ALL
)
SELECT location_id, hour_of_day, zone_name,
       coalesce(leaving.n, 0) AS departures, coalesce(coming.n, 0) AS arrivals,
       arrivals - departures AS net_arrivals,
       sum(net_arrivals) OVER (PARTITION BY location_id ORDER BY hour_of_day)::BIGINT AS running_net
FROM leaving FULL JOIN coming USING (location_id, hour_of_day) LEFT JOIN zones USING (location_id)
WHERE location_id IS NOT NULL
