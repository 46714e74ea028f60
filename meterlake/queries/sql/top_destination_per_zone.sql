-- uses: routes_ranked
SELECT * EXCLUDE (rank_within_pickup_zone)
FROM routes_ranked
WHERE rank_within_pickup_zone = 1
ORDER BY trip_count DESC, pickup_location_id NULLS FIRST, dropoff_location_id NULLS FIRST
LIMIT 5
