SELECT source_year, source_month,
       min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup,
       count(*) FILTER (picked_up < filed) AS rows_before,
       count(*) FILTER (picked_up = filed) AS rows_within,
       count(*) FILTER (picked_up > filed) AS rows_after,
       count(*) FILTER (picked_up IS NULL) AS null_pickups
FROM (
    SELECT *, date_trunc('month', tpep_pickup_datetime) AS picked_up,
           make_date(source_year, source_month, 1) AS filed
    FROM raw_trips
)
GROUP BY source_year, source_month
