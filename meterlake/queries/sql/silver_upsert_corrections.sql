-- uses: corrected_trips as trips, derived_trips
SELECT * EXCLUDE (correction_id), correction_id FROM derived_trips
