-- uses: kept_trips as trips, derived_trips
SELECT * FROM derived_trips
