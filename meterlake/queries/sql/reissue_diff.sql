WITH earlier AS (
    SELECT * FROM raw_trips SEMI JOIN reissued_trips USING (source_year, source_month)
), sides AS (
    SELECT *, -1 AS side FROM earlier
    UNION ALL SELECT *, 1 FROM reissued_trips
    UNION ALL SELECT *, 0 FROM (SELECT * FROM earlier INTERSECT ALL SELECT * FROM reissued_trips)
)
SELECT source_year, source_month, vendorid,
       count(*) FILTER (side = -1) AS old_rows,
       count(*) FILTER (side = 1) AS new_rows,
       count(*) FILTER (side = 0) AS unchanged_rows,
       old_rows - unchanged_rows AS removed_rows,
       new_rows - unchanged_rows AS added_rows,
       coalesce(round(sum(side * TRY_CAST(total_amount::VARCHAR AS DECIMAL(28, 10))), 2), 0)::DOUBLE
           AS total_amount_change
FROM sides
GROUP BY source_year, source_month, vendorid
