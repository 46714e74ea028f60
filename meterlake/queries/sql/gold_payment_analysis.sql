-- uses: regular_trips
SELECT payment_type_label, count(*) AS trip_count,
       round(sum(total), 2)::DOUBLE AS total_revenue,
       round(avg(total)::DECIMAL(30, 10), 2)::DOUBLE AS avg_fare,
       round(avg(tip)::DECIMAL(30, 10), 2)::DOUBLE AS avg_tip,
       round((100 * sum(tip) / sum(fare))::DECIMAL(30, 10), 2)::DOUBLE AS tip_rate_pct,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 10), 2)::DOUBLE
           AS share_of_trips_pct
FROM regular_trips
GROUP BY payment_type_label
