-- uses: valid_trips
WITH unpriced AS (
    SELECT *, round(TRY_CAST(total_amount::VARCHAR AS DECIMAL(30, 10)) - coalesce(list_sum(
        list_transform(
            [extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
             congestion_surcharge, airport_fee],
            lambda charge: TRY_CAST(charge::VARCHAR AS DECIMAL(30, 10))
        )
    ), 0), 2)::DOUBLE AS recovered_fare
    FROM judged_trips
    WHERE fare_amount IS NULL AND len(failures) = 1
)
SELECT vendor_id, tpep_pickup_datetime, source_year, source_month, total_amount, recovered_fare
FROM unpriced
ANTI JOIN valid_trips AS kept
    ON kept.vendor_id IS NOT DISTINCT FROM unpriced.vendor_id
   AND kept.tpep_pickup_datetime = unpriced.tpep_pickup_datetime
WHERE recovered_fare > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY vendor_id, tpep_pickup_datetime
    ORDER BY tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id NULLS FIRST,
             store_and_fwd_flag NULLS FIRST, pickup_location_id NULLS FIRST,
             dropoff_location_id NULLS FIRST, payment_type NULLS FIRST, recovered_fare,
             extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
             tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST, total_amount,
             congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST, source_year, source_month
)
