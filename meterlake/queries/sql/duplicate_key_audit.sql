-- uses: valid_trips
WITH versions AS (SELECT DISTINCT * EXCLUDE (source_year, source_month) FROM valid_trips)
SELECT vendor_id, tpep_pickup_datetime, count(*) AS row_count,
       (SELECT count(*) FROM versions
        WHERE versions.vendor_id IS NOT DISTINCT FROM trip.vendor_id
          AND versions.tpep_pickup_datetime = trip.tpep_pickup_datetime) AS versions,
       count(DISTINCT (source_year, source_month)) AS source_months,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM valid_trips AS trip
GROUP BY vendor_id, tpep_pickup_datetime
HAVING count(*) > 1
