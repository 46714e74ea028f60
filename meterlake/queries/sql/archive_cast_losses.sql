-- uses: typed_archive
WITH texts AS (
    SELECT source_year, source_month, column_name,
           count(*) FILTER (content IS NULL) AS null_values,
           count(*) FILTER (trim(content, ' ') = '') AS blank_values,
           count(*) FILTER (trim(content, ' ') <> '') AS filled
    FROM archive_trips UNPIVOT INCLUDE NULLS (
        content FOR column_name IN (COLUMNS(* EXCLUDE (source_year, source_month)))
    )
    WHERE column_name <> 'store_and_fwd_flag'
    GROUP BY ALL
), readable AS (
    UNPIVOT (
        SELECT source_year, source_month, count(COLUMNS(* EXCLUDE (source_year, source_month)))
        FROM typed_archive GROUP BY ALL
    ) ON COLUMNS(* EXCLUDE (source_year, source_month)) INTO NAME column_name VALUE typed_values
)
SELECT * EXCLUDE (filled), filled - typed_values AS unreadable_values
FROM texts JOIN readable USING (source_year, source_month, column_name)
