-- uses: live_pickups
SELECT pickup_location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS pickups
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM live_pickups
)
GROUP BY ALL
