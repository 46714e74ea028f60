-- uses: regular_trips
WITH placed AS (
    SELECT *, count(DISTINCT pickup_date) OVER (PARTITION BY pickup_dow) AS dates,
           count(*) OVER (PARTITION BY pickup_location_id, pickup_dow, pickup_hour) AS usual
    FROM regular_trips
    WHERE pickup_location_id IS NOT NULL
)
SELECT pickup_location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       count(*) AS trips, usual / dates AS expected_trips, count(*) * dates / usual AS surge_ratio
FROM placed
GROUP BY pickup_location_id, hour_start, usual, dates
HAVING count(*) >= 5 AND count(*) * dates >= 3 * usual
