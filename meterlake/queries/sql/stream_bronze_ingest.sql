-- uses: bronze_ingest
SELECT source_year, source_month, source_file, count(*) AS row_count,
       count(*) FILTER (fare_amount IS NULL) AS null_fares,
       min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM bronze_ingest
GROUP BY ALL
