-- uses: regular_trips
SELECT pickup_date, count(*) AS total_trips,
       round(sum(fare), 2)::DOUBLE AS total_fare_revenue,
       round(sum(total), 2)::DOUBLE AS total_revenue,
       round(sum(tip), 2)::DOUBLE AS total_tips,
       round(avg(fare)::DECIMAL(30, 10), 2)::DOUBLE AS avg_fare,
       round(avg(miles)::DECIMAL(30, 10), 2)::DOUBLE AS avg_distance_miles,
       round(avg(duration)::DECIMAL(30, 10), 2)::DOUBLE AS avg_duration_minutes,
       round(avg(passenger_count)::DECIMAL(30, 10), 2)::DOUBLE AS avg_passengers
FROM regular_trips
GROUP BY pickup_date
