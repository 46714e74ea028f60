-- Raw rows under their cleaned names and types.
SELECT vendorid AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance,
       TRY_CAST(trunc(ratecodeid) AS INTEGER) AS rate_code_id, store_and_fwd_flag,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       TRY_CAST(payment_type AS INTEGER) AS payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee, source_year, source_month
FROM raw_trips
