-- Statistics of "column_values", which has a row of column_name and x for each value.
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value,
       if(count(x) > 1 AND bool_or(NOT isfinite(x)), 'NaN'::DOUBLE,
          stddev_samp(x) FILTER (isfinite(x))) AS stddev_value,
       min(x) AS min_value, max(x) AS max_value
FROM column_values
GROUP BY column_name
