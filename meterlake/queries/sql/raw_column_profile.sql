WITH cells AS (
    FROM (
        SELECT source_year, source_month, COLUMNS(* EXCLUDE (
            source_year, source_month, tpep_pickup_datetime, tpep_dropoff_datetime,
            store_and_fwd_flag
        ))::DOUBLE
        FROM raw_trips
    )
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (source_year, source_month))))
)
SELECT source_year, source_month, column_name, count(*) AS row_count,
       count(*) FILTER (x IS NULL) AS null_values,
       count(*) FILTER (x = 0) AS zero_values,
       count(*) FILTER (x < 0) AS negative_values,
       min(x) AS min_value, max(x) AS max_value
FROM cells
GROUP BY source_year, source_month, column_name
