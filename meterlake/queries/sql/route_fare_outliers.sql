-- uses: decimal_trips
-- A fare without a decimal is NaN or infinite, and so above every other.
WITH quartiles AS (
    SELECT pickup_location_id, dropoff_location_id,
           list(fare ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1,
           list(fare ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM decimal_trips
    GROUP BY pickup_location_id, dropoff_location_id
    HAVING count(*) >= 10
)
SELECT vendor_id, tpep_pickup_datetime, pickup_location_id, dropoff_location_id, fare_amount,
       q1::DOUBLE AS q1_fare, q3::DOUBLE AS q3_fare, if(fare < q1, 'low', 'high') AS direction
FROM decimal_trips JOIN quartiles USING (pickup_location_id, dropoff_location_id)
WHERE fare NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
   OR fare IS NULL AND q3 IS NOT NULL
