-- uses: silver_clean
SELECT source_year, source_month, bronze_rows,
       coalesce(kept, 0) AS silver_rows, coalesce(regular, 0) AS gold_trips
FROM (SELECT source_year, source_month, count(*) AS bronze_rows FROM raw_trips GROUP BY ALL)
LEFT JOIN (
    SELECT source_year, source_month, count(*) AS kept, count(*) FILTER (NOT is_outlier) AS regular
    FROM silver_clean GROUP BY ALL
) USING (source_year, source_month)
