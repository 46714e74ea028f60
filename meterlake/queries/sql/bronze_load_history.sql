WITH loads AS (
    SELECT 1 AS issue, source_year, source_month, count(*) AS n FROM raw_trips GROUP BY ALL
    UNION ALL
    SELECT 2, source_year, source_month, count(*) FROM reissued_trips GROUP BY ALL
), changes AS (
    SELECT *, lag(n) OVER (PARTITION BY source_year, source_month ORDER BY issue) AS replaced
    FROM loads
)
SELECT row_number() OVER in_order - 1 AS version,
       if(replaced IS NULL, 'append', 'replace') AS operation,
       source_year, source_month,
       printf('yellow_tripdata_%d-%02d.parquet', source_year, source_month) AS source_file,
       n AS rows_written,
       coalesce(replaced, 0) AS rows_removed,
       (sum(n - coalesce(replaced, 0)) OVER in_order)::BIGINT AS table_rows
FROM changes
WINDOW in_order AS (ORDER BY issue, source_year, source_month)
