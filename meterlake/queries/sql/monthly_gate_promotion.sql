-- uses: ordered_trips
WITH gate AS (
    SELECT source_year, source_month, count(*) AS row_count,
           round(avg((fare_amount IS NULL)::INTEGER)::DECIMAL(30, 12), 4)::DOUBLE AS fare_null_rate,
           round(avg((tpep_pickup_datetime IS NULL)::INTEGER)::DECIMAL(30, 12), 4)::DOUBLE
               AS pickup_null_rate,
           row_count >= 100 AND fare_null_rate < 0.01 AND pickup_null_rate < 0.01 AS promoted
    FROM raw_trips
    GROUP BY source_year, source_month
), kept AS (
    SELECT source_year, source_month, place
    FROM ordered_trips JOIN gate USING (source_year, source_month)
    WHERE promoted
    QUALIFY place = min(place) OVER (PARTITION BY vendor_id, tpep_pickup_datetime)
)
SELECT gate.*, count(place) AS silver_rows
FROM gate LEFT JOIN kept USING (source_year, source_month)
GROUP BY ALL
