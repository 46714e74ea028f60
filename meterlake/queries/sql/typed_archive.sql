-- Archive rows with the columns of raw_trips. Text of the wrong form is first blanked out.
WITH well_formed AS (
    SELECT source_year, source_month, store_and_fwd_flag,
           regexp_extract(
               COLUMNS('^tpep_.*'),
               '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-9]{2}:[0-5][0-9]) *$', 1),
           regexp_extract(
               COLUMNS(* EXCLUDE (source_year, source_month, store_and_fwd_flag,
                                  tpep_pickup_datetime, tpep_dropoff_datetime)),
               '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)
    FROM archive_trips
)
SELECT TRY_CAST(split_part(vendorid, '.', 1) AS BIGINT) AS vendorid,
       TRY_CAST(COLUMNS('^tpep_.*') AS TIMESTAMP),
       TRY_CAST(split_part(COLUMNS(['passenger_count', 'ratecodeid', 'payment_type']), '.', 1)
                AS INTEGER),
       TRY_CAST(split_part(COLUMNS(['pulocationid', 'dolocationid']), '.', 1) AS BIGINT),
       TRY_CAST(COLUMNS(['trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
                         'tolls_amount', 'improvement_surcharge', 'total_amount',
                         'congestion_surcharge']) AS DOUBLE),
       NULL::DOUBLE AS airport_fee, store_and_fwd_flag, source_year, source_month
FROM well_formed
