WITH stored AS (
    SELECT *, false AS reloaded
    FROM raw_trips ANTI JOIN reissued_trips USING (source_year, source_month)
    UNION ALL BY NAME
    SELECT *, true AS reloaded FROM reissued_trips
), first_issue AS (
    SELECT source_year, source_month, count(*) AS n FROM raw_trips GROUP BY ALL
)
SELECT source_year, source_month, reloaded,
       coalesce(max(n), 0) AS rows_before,
       count(*) AS rows_after,
       count(*) - count(fare_amount) AS null_fares_after,
       round(sum(TRY_CAST(total_amount::VARCHAR AS DECIMAL(30, 10))), 2)::DOUBLE
           AS total_amount_after
FROM stored LEFT JOIN first_issue USING (source_year, source_month)
GROUP BY source_year, source_month, reloaded
