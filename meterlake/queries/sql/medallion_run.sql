-- uses: all_checks, gold_build
WITH outcomes AS (
    SELECT layer, list_position(['bronze', 'silver', 'gold'], layer) AS stage,
           if(check_name = 'minimum_row_count', metric >= 1000, status = 'PASS') AS ok
    FROM all_checks
), gates AS (
    SELECT layer, count(*) FILTER (ok) AS passed, count(*) FILTER (NOT ok) AS failed,
           stage > (SELECT min(stage) FROM outcomes WHERE NOT ok) AS skipped
    FROM outcomes
    GROUP BY layer, stage
), sizes AS (
    SELECT 'gold' AS layer, * FROM gold_build
    UNION ALL SELECT 'bronze', 'bronze', count(*), count(*) FROM raw_trips
    UNION ALL SELECT 'silver', 'silver', count(*), count(*) FROM silver_clean
)
SELECT table_name, layer,
       CASE WHEN skipped THEN 'SKIPPED' WHEN failed > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       if(skipped, NULL, row_count) AS row_count, if(skipped, NULL, trip_count) AS trip_count,
       if(skipped, NULL, passed) AS checks_passed, if(skipped, NULL, failed) AS checks_failed
FROM sizes JOIN gates USING (layer)
