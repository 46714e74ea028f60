-- The corrections that can be applied, typed.
WITH typed AS (
    SELECT * EXCLUDE (vendorid, ratecodeid, pulocationid, dolocationid, reason_text) REPLACE (
               lower(trim(change_kind, ' ')) AS change_kind,
               TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
               TRY_CAST(payment_type AS INTEGER) AS payment_type
           ),
           vendorid AS vendor_id, TRY_CAST(trunc(ratecodeid) AS INTEGER) AS rate_code_id,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id
    FROM trip_corrections
)
SELECT * FROM typed
WHERE change_kind = 'delete' AND tpep_pickup_datetime IS NOT NULL
   OR change_kind = 'upsert' AND fare_amount > 0 AND trip_distance >= 0
      AND tpep_pickup_datetime <= TIMESTAMP '2025-01-01'
      AND tpep_dropoff_datetime > tpep_pickup_datetime AND passenger_count BETWEEN 1 AND 8
