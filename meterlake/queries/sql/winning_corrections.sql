-- uses: usable_corrections
-- The usable correction that wins for each business key.
SELECT * FROM usable_corrections
QUALIFY row_number() OVER (
    PARTITION BY vendor_id, tpep_pickup_datetime ORDER BY issued_at DESC, correction_id DESC
) = 1
