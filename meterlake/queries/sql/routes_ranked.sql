-- uses: gold_top_routes
SELECT *, 1 + (SELECT count(*) FROM gold_top_routes AS other
               WHERE other.pickup_location_id IS NOT DISTINCT FROM route.pickup_location_id
                 AND other.trip_count > route.trip_count)::INTEGER AS rank_within_pickup_zone
FROM gold_top_routes AS route
