-- uses: silver_clean
SELECT count(*) AS silver_rows, count(*) FILTER (is_outlier) AS outlier_rows,
       round((100 * avg(is_outlier::INTEGER))::DECIMAL(30, 12), 4)::DOUBLE AS outlier_pct
FROM silver_clean
