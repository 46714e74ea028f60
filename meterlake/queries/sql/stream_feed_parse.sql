-- Values are read from their JSON text, in which only a number can be cast to one.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body, [
        'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID',
        'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
        'improvement_surcharge', 'total_amount', 'congestion_surcharge'
    ] AS wanted
    FROM trip_feed
), judged AS (
    SELECT message_id, received_at,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN list_has_all(json_keys(body), wanted) THEN 'ok'
                ELSE 'incomplete' END AS status,
           if(status = 'ok', body, NULL) AS trip,
           list_transform(
               [trip ->> 'tpep_pickup_datetime', trip ->> 'tpep_dropoff_datetime'],
               lambda moment: TRY_CAST(regexp_extract(
                   moment, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-5][0-9]$'
               ) AS TIMESTAMP)
           ) AS times
    FROM objects
)
SELECT message_id, received_at, status,
       TRY_CAST(trunc(TRY_CAST((trip -> 'VendorID')::VARCHAR AS DOUBLE)) AS BIGINT) AS vendor_id,
       times[1] AS tpep_pickup_datetime, times[2] AS tpep_dropoff_datetime,
       TRY_CAST(trunc(TRY_CAST((trip -> 'passenger_count')::VARCHAR AS DOUBLE)) AS INTEGER)
           AS passenger_count,
       TRY_CAST((trip -> 'trip_distance')::VARCHAR AS DOUBLE) AS trip_distance,
       TRY_CAST(trunc(TRY_CAST((trip -> 'RatecodeID')::VARCHAR AS DOUBLE)) AS INTEGER)
           AS rate_code_id,
       if(json_type(trip, 'store_and_fwd_flag') = 'VARCHAR', trip ->> 'store_and_fwd_flag', NULL)
           AS store_and_fwd_flag,
       TRY_CAST(trunc(TRY_CAST((trip -> 'PULocationID')::VARCHAR AS DOUBLE)) AS BIGINT)
           AS pickup_location_id,
       TRY_CAST(trunc(TRY_CAST((trip -> 'DOLocationID')::VARCHAR AS DOUBLE)) AS BIGINT)
           AS dropoff_location_id,
       TRY_CAST(trunc(TRY_CAST((trip -> 'payment_type')::VARCHAR AS DOUBLE)) AS INTEGER)
           AS payment_type,
       TRY_CAST((trip -> 'fare_amount')::VARCHAR AS DOUBLE) AS fare_amount,
       TRY_CAST((trip -> 'extra')::VARCHAR AS DOUBLE) AS extra,
       TRY_CAST((trip -> 'mta_tax')::VARCHAR AS DOUBLE) AS mta_tax,
       TRY_CAST((trip -> 'tip_amount')::VARCHAR AS DOUBLE) AS tip_amount,
       TRY_CAST((trip -> 'tolls_amount')::VARCHAR AS DOUBLE) AS tolls_amount,
       TRY_CAST((trip -> 'improvement_surcharge')::VARCHAR AS DOUBLE) AS improvement_surcharge,
       TRY_CAST((trip -> 'total_amount')::VARCHAR AS DOUBLE) AS total_amount,
       TRY_CAST((trip -> 'congestion_surcharge')::VARCHAR AS DOUBLE) AS congestion_surcharge,
       TRY_CAST((trip -> 'airport_fee')::VARCHAR AS DOUBLE) AS airport_fee
FROM judged
