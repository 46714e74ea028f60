-- uses: all_checks
SELECT coalesce(layer, 'all') AS layer, count(*) AS total_checks,
       count(*) FILTER (status = 'PASS') AS passed,
       count(*) FILTER (status = 'FAIL') AS failed,
       coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (status = 'FAIL'), '')
           AS failed_checks,
       failed = 0 AS all_passed
FROM all_checks
GROUP BY ROLLUP (all_checks.layer)
