-- uses: valid_messages
SELECT DISTINCT vendor_id, tpep_pickup_datetime AS pickup, pickup_location_id
FROM valid_messages
WHERE pickup_location_id IS NOT NULL
