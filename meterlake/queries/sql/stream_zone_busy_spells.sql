-- uses: live_pickups
WITH marked AS (
    SELECT *, if(pickup <= lag(pickup) OVER (PARTITION BY pickup_location_id ORDER BY pickup)
                           + INTERVAL 10 MINUTE, 0, 1) AS opens
    FROM live_pickups
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY pickup_location_id ORDER BY pickup) AS spell FROM marked
)
SELECT pickup_location_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       count(*) AS pickups
FROM numbered
GROUP BY pickup_location_id, spell
