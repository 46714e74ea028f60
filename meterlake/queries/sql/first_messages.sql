-- uses: valid_messages
SELECT * EXCLUDE (received_at, status) FROM valid_messages
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, tpep_pickup_datetime ORDER BY received_at, message_id
) = 1
