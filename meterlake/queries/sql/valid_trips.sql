-- uses: judged_trips
SELECT * EXCLUDE (failures) FROM judged_trips WHERE len(failures) = 0
