-- uses: silver_clean
WITH active AS (
    SELECT vendor_id, pickup_date, count(*) AS n
    FROM silver_clean
    WHERE pickup_year = source_year AND pickup_month = source_month
    GROUP BY ALL
)
SELECT active.vendor_id, active.pickup_date + 1 AS gap_start, later.pickup_date - 1 AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS gap_days, active.n AS trips_day_before
FROM active
ASOF JOIN active AS later
    ON later.vendor_id = active.vendor_id AND active.pickup_date < later.pickup_date
WHERE gap_days > 0
