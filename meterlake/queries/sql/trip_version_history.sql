-- uses: kept_trips, usable_corrections
WITH versions AS (
    SELECT *, 'original' AS change_kind FROM kept_trips
    UNION ALL BY NAME
    SELECT DISTINCT * FROM usable_corrections WHERE change_kind = 'upsert'
    UNION ALL BY NAME
    SELECT DISTINCT vendor_id, tpep_pickup_datetime, change_kind, correction_id, issued_at
    FROM usable_corrections WHERE change_kind = 'delete'
)
SELECT vendor_id, tpep_pickup_datetime, (row_number() OVER trip)::INTEGER AS version_no,
       change_kind, correction_id, issued_at AS valid_from, lead(issued_at) OVER trip AS valid_to,
       tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
       pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       airport_fee
FROM versions
WINDOW trip AS (
    PARTITION BY vendor_id, tpep_pickup_datetime ORDER BY issued_at NULLS FIRST, correction_id
)
