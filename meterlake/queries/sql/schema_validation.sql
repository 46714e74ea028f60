-- uses: header_columns
WITH wanted AS (
    SELECT source_file, unnest([
        'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID',
        'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
        'improvement_surcharge', 'total_amount', 'congestion_surcharge'
    ]) AS column_name
    FROM source_files
), marked AS (
    SELECT source_file, column_name,
           CASE WHEN wanted.column_name IS NULL THEN 'extra'
                WHEN header_columns.column_name IS NULL THEN 'missing'
                ELSE 'present' END AS status
    FROM wanted FULL JOIN header_columns USING (source_file, column_name)
)
SELECT *, bool_and(status <> 'missing') OVER (PARTITION BY source_file) AS file_accepted
FROM marked
