-- uses: regular_trips
SELECT grouping(month_start, district, payment_type_label)::INTEGER AS rolled_up,
       month_start, district, payment_type_label, count(*) AS trips,
       round(sum(total), 2)::DOUBLE AS total_revenue,
       round(sum(tip), 2)::DOUBLE AS total_tips,
       round(avg(fare)::DECIMAL(30, 10), 2)::DOUBLE AS avg_fare
FROM (SELECT *, make_date(pickup_year, pickup_month, 1) AS month_start FROM regular_trips)
LEFT JOIN zones ON location_id = pickup_location_id
GROUP BY CUBE (month_start, district, payment_type_label)
HAVING count(*) > 0
