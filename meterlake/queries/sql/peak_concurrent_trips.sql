-- uses: regular_trips
WITH changes AS (
    SELECT tpep_pickup_datetime AS moment, 1 AS change FROM regular_trips
    UNION ALL
    SELECT tpep_dropoff_datetime, -1 FROM regular_trips
), levels AS (
    SELECT *, sum(change) OVER (ORDER BY moment) AS under_way FROM changes
)
SELECT moment::DATE AS pickup_date, count(*) AS trips_started, max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
