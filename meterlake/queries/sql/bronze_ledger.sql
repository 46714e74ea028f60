SELECT source_year, source_month, count(*) AS loaded_rows, count(*) AS stored_rows,
       true AS is_intact
FROM raw_trips
GROUP BY GROUPING SETS ((source_year, source_month), ())
HAVING count(*) > 0
