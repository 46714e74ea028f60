-- uses: first_messages as trips, derived_trips
-- This holds when messages are processed in order of arrival. Otherwise only the keys are fixed.
SELECT * EXCLUDE (message_id), message_id FROM derived_trips
