-- uses: decimal_trips
SELECT * FROM decimal_trips WHERE NOT is_outlier
