-- uses: regular_trips
SELECT origin.district AS pickup_district, destination.district AS dropoff_district,
       count(*) AS trips,
       round(sum(total), 2)::DOUBLE AS total_revenue,
       round(avg(duration)::DECIMAL(30, 10), 2)::DOUBLE AS avg_duration,
       round((100 * count(*) / sum(count(*)) OVER (PARTITION BY origin.district))
             ::DECIMAL(30, 10), 2)::DOUBLE AS share_of_origin_pct
FROM regular_trips
LEFT JOIN zones AS origin ON origin.location_id = pickup_location_id
LEFT JOIN zones AS destination ON destination.location_id = dropoff_location_id
GROUP BY origin.district, destination.district
