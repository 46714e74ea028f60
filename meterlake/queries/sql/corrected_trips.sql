-- uses: kept_trips, winning_corrections
SELECT * EXCLUDE (source_year, source_month)
FROM kept_trips AS trip
ANTI JOIN winning_corrections AS correction
    ON correction.vendor_id IS NOT DISTINCT FROM trip.vendor_id
   AND correction.tpep_pickup_datetime = trip.tpep_pickup_datetime
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, change_kind) FROM winning_corrections WHERE change_kind = 'upsert'
