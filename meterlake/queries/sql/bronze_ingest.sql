SELECT *, printf('yellow_tripdata_%d-%02d.parquet', source_year, source_month) AS source_file
FROM raw_trips
