-- uses: regular_trips
SELECT distance_band, count(*) AS trip_count,
       round(avg(fare)::DECIMAL(30, 10), 2)::DOUBLE AS avg_fare,
       round(avg(tip)::DECIMAL(30, 10), 2)::DOUBLE AS avg_tip,
       round(avg(duration)::DECIMAL(30, 10), 2)::DOUBLE AS avg_duration_min,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 10), 2)::DOUBLE AS share_pct
FROM regular_trips
GROUP BY distance_band
