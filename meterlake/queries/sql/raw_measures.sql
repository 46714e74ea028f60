-- The row of nulls keeps every column in the result when the table is empty.
SELECT unnest(['fare_amount', 'trip_distance', 'passenger_count', 'total_amount', 'tip_amount'])
           AS column_name,
       unnest([fare_amount, trip_distance, passenger_count, total_amount, tip_amount]) AS x
FROM (SELECT * FROM raw_trips UNION ALL BY NAME SELECT NULL AS fare_amount)
