-- The rows of "trips" with the derived columns. Here and in the other files, a quotient is cast to
-- ten decimal places before it is rounded, which removes floating-point noise at ties.
SELECT *,
       round(((floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60)
             ::DECIMAL(30, 10), 2)::DOUBLE AS trip_duration_minutes,
       CASE WHEN trip_distance > 0 AND isfinite(trip_distance) AND isfinite(fare_amount)
            THEN coalesce(round(TRY_CAST(fare_amount / trip_distance AS DECIMAL(30, 10)), 2),
                          fare_amount / trip_distance)
       END AS fare_per_mile,
       tpep_pickup_datetime::DATE AS pickup_date,
       hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
       dayofweek(tpep_pickup_datetime)::INTEGER + 1 AS pickup_dow,
       month(tpep_pickup_datetime)::INTEGER AS pickup_month,
       year(tpep_pickup_datetime)::INTEGER AS pickup_year,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
       END AS payment_type_label,
       fare_amount > 500 AS is_outlier
FROM trips
