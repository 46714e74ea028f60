WITH refunds AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, -fare_amount AS refunded_fare,
           count(*) AS refund_rows
    FROM raw_trips WHERE fare_amount < 0 GROUP BY ALL
), charges AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount AS refunded_fare,
           count(*) AS n
    FROM raw_trips GROUP BY ALL
)
SELECT refunds.*, coalesce(n, 0) AS charge_rows,
       CASE WHEN n IS NULL THEN 'orphan' WHEN refund_rows > n THEN 'over_refunded'
            ELSE 'matched' END AS status
FROM refunds
LEFT JOIN charges USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, refunded_fare)
