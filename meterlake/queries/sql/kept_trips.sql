-- uses: ordered_trips
SELECT * EXCLUDE (place) FROM ordered_trips WHERE place = 1
