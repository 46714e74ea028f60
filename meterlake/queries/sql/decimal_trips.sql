-- uses: silver_clean
-- Cleaned trips with their measures as the decimals they print as, and their distance band.
SELECT *,
       TRY_CAST(fare_amount::VARCHAR AS DECIMAL(30, 10)) AS fare,
       TRY_CAST(tip_amount::VARCHAR AS DECIMAL(30, 10)) AS tip,
       TRY_CAST(total_amount::VARCHAR AS DECIMAL(30, 10)) AS total,
       TRY_CAST(trip_distance::VARCHAR AS DECIMAL(30, 10)) AS miles,
       TRY_CAST(trip_duration_minutes::VARCHAR AS DECIMAL(30, 10)) AS duration,
       CASE WHEN trip_distance >= 15 THEN '15+ miles' WHEN trip_distance >= 7 THEN '7–15 miles'
            WHEN trip_distance >= 3 THEN '3–7 miles' WHEN trip_distance >= 1 THEN '1–3 miles'
            ELSE '< 1 mile' END AS distance_band
FROM silver_clean
