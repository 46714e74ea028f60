-- uses: regular_trips
SELECT pickup_hour, pickup_dow, count(*) AS total_trips,
       round(avg(fare)::DECIMAL(30, 10), 2)::DOUBLE AS avg_fare,
       round(avg(miles)::DECIMAL(30, 10), 2)::DOUBLE AS avg_distance,
       round(avg(duration)::DECIMAL(30, 10), 2)::DOUBLE AS avg_duration,
       dayname(min(pickup_date)) AS day_of_week_label
FROM regular_trips
GROUP BY pickup_hour, pickup_dow
