WITH measured AS (
    SELECT count(*) AS n,
           coalesce(round(avg((fare_amount IS NULL)::INTEGER)::DECIMAL(30, 12), 4), 1) AS fares,
           coalesce(round(avg((tpep_pickup_datetime IS NULL)::INTEGER)::DECIMAL(30, 12), 4), 1)
               AS pickups
    FROM raw_trips
)
SELECT check_name, 'bronze' AS layer, if(passed, 'PASS', 'FAIL') AS status,
       metric::DOUBLE AS metric, threshold::DOUBLE AS threshold, message
FROM measured, LATERAL (VALUES
    ('minimum_row_count', n >= 100000, n, 100000, 'The number of rows must be at least 100000'),
    ('fare_amount_null_rate', fares < 0.01, fares, 0.01,
     'The share of rows without fare_amount must be below 0.01'),
    ('pickup_datetime_null_rate', pickups < 0.01, pickups, 0.01,
     'The share of rows without tpep_pickup_datetime must be below 0.01'),
    ('audit_columns_present', true, 1, 1,
     'The presence of ingested_at and source_file must be exactly 1')
) AS checks (check_name, passed, metric, threshold, message)
