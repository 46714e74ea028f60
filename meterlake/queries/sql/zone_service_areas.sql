-- uses: regular_trips
WITH RECURSIVE routes AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS destination, count(*) AS n
    FROM regular_trips WHERE origin <> destination GROUP BY ALL
), main AS (
    SELECT origin, first(destination ORDER BY n DESC, destination) AS destination
    FROM routes GROUP BY origin
), links AS (
    SELECT origin, destination FROM main UNION SELECT destination, origin FROM main
), reach (location_id, member) AS (
    SELECT DISTINCT unnest([origin, destination]), unnest([origin, destination]) FROM routes
    UNION
    SELECT location_id, destination FROM reach JOIN links ON origin = member
)
SELECT location_id, destination AS main_destination_id, min(member) AS area_id,
       count(*) AS area_zones
FROM reach LEFT JOIN main ON origin = location_id
GROUP BY ALL
