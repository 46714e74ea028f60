-- uses: judged_trips
SELECT * EXCLUDE (failures), failures[1] AS reject_reason, len(failures)::INTEGER AS rules_failed
FROM judged_trips
WHERE len(failures) > 0
