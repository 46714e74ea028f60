-- uses: winning_corrections
SELECT vendor_id, tpep_pickup_datetime, correction_id, issued_at,
       change_kind = 'delete' AS is_deleted,
       if(change_kind = 'delete', NULL, COLUMNS(['fare_amount', 'tip_amount', 'total_amount']))
FROM winning_corrections
