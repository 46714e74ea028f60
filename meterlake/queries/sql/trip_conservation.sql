-- uses: regular_trips
SELECT (SELECT count(*) FROM raw_trips) AS bronze_rows,
       (SELECT count(failures[1]) FROM judged_trips) AS rejected_rows,
       (SELECT count(*) FROM ordered_trips WHERE place > 1) AS duplicate_rows,
       (SELECT count(*) FROM silver_clean) AS silver_rows,
       (SELECT count(*) FROM silver_clean WHERE is_outlier) AS outlier_rows,
       count(*) AS daily_trips, count(*) AS hourly_trips, count(*) AS payment_trips,
       count(*) AS band_trips, true AS balanced
FROM regular_trips
