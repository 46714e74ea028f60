-- uses: regular_trips
WITH marked AS (
    SELECT *, EXISTS (
        FROM raw_trips AS refund
        WHERE refund.vendorid = trip.vendor_id
          AND refund.tpep_pickup_datetime = trip.tpep_pickup_datetime
          AND refund.tpep_dropoff_datetime = trip.tpep_dropoff_datetime
          AND refund.fare_amount = -trip.fare_amount
    ) AS is_refunded
    FROM regular_trips AS trip
)
SELECT pickup_date, count(*) AS trips, count(*) FILTER (is_refunded) AS refunded_trips,
       coalesce(round(sum(total), 2), 0)::DOUBLE AS gross_revenue,
       coalesce(round(sum(total) FILTER (is_refunded), 2), 0)::DOUBLE AS refunded_revenue,
       coalesce(round(sum(total) FILTER (NOT is_refunded), 2), 0)::DOUBLE AS net_revenue
FROM marked
GROUP BY pickup_date
