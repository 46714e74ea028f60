-- uses: decimal_trips
SELECT payment_type_label, count(*) AS trips,
       round(avg(tip)::DECIMAL(30, 10), 2)::DOUBLE AS avg_tip
FROM decimal_trips
GROUP BY payment_type_label
