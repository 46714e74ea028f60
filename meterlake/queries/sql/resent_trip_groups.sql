-- uses: kept_trips
WITH marked AS (
    SELECT vendor_id, pickup_location_id, dropoff_location_id, trip_distance, total_amount,
           tpep_pickup_datetime AS pickup,
           [vendor_id, pickup_location_id, dropoff_location_id, trip_distance, total_amount] AS alike,
           if(pickup <= lag(pickup) OVER (PARTITION BY alike ORDER BY pickup) + INTERVAL 10 SECOND,
              0, 1) AS opens
    FROM kept_trips
    WHERE list_count(alike) = 5
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY alike ORDER BY pickup) AS run FROM marked
)
SELECT vendor_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       pickup_location_id, dropoff_location_id, trip_distance, total_amount, count(*) AS trips
FROM numbered
GROUP BY vendor_id, pickup_location_id, dropoff_location_id, trip_distance, total_amount, run
HAVING count(*) > 1
