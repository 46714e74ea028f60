-- uses: ordered_trips
WITH fates AS (
    SELECT * FROM ordered_trips
    UNION ALL BY NAME
    SELECT * FROM judged_trips WHERE len(failures) > 0
)
SELECT vendor_id, source_year, source_month, count(*) AS raw_rows,
       count(*) FILTER (place IS NULL) AS rejected_rows,
       count(*) FILTER (place > 1) AS duplicate_rows,
       count(*) FILTER (place = 1) AS kept_rows,
       count(*) FILTER (place = 1 AND fare_amount > 500) AS outlier_rows,
       count(*) FILTER (year(tpep_pickup_datetime) <> source_year
                        OR month(tpep_pickup_datetime) <> source_month) AS misfiled_rows,
       kept_rows / raw_rows AS kept_share
FROM fates
GROUP BY vendor_id, source_year, source_month
