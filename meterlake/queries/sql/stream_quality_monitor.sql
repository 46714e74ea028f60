-- uses: valid_messages
WITH hours AS (
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
           count(*) FILTER (status = 'ok') AS ok_messages,
           ok_messages - count(fare_amount) AS null_fares,
           ok_messages - count(tpep_pickup_datetime) AS null_pickups,
           ok_messages - count(*) FILTER (message_id IN (SELECT message_id FROM valid_messages))
               AS invalid_trips,
           count(*) FILTER (received_at > tpep_dropoff_datetime + INTERVAL 1 HOUR) AS late_messages
    FROM stream_feed_parse
    GROUP BY hour_start
)
SELECT *, if(100 * greatest(null_fares, null_pickups) < ok_messages, 'PASS', 'FAIL') AS status
FROM hours
