-- uses: valid_trips
-- Valid rows, numbered within their business key in order of precedence.
SELECT *, row_number() OVER (
    PARTITION BY vendor_id, tpep_pickup_datetime
    ORDER BY tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id NULLS FIRST,
             store_and_fwd_flag NULLS FIRST, pickup_location_id NULLS FIRST,
             dropoff_location_id NULLS FIRST, payment_type NULLS FIRST, fare_amount,
             extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
             tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST, total_amount NULLS FIRST,
             congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST, source_year, source_month
) AS place
FROM valid_trips
