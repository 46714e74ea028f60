-- uses: decimal_trips
WITH gaps AS (
    SELECT *, round(total - coalesce(list_sum(list_transform(
        [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         congestion_surcharge, airport_fee],
        lambda charge: TRY_CAST(charge::VARCHAR AS DECIMAL(30, 10))
    )), 0), 2) AS gap
    FROM decimal_trips
)
SELECT vendor_id, pickup_year, pickup_month, count(*) AS trips,
       count(*) FILTER (gap IS NULL) AS missing_totals,
       count(*) FILTER (gap > 0) AS over_trips,
       count(*) FILTER (gap < 0) AS under_trips,
       coalesce(sum(gap), 0)::DOUBLE AS net_gap,
       coalesce(max(abs(gap)), 0)::DOUBLE AS largest_gap
FROM gaps
GROUP BY vendor_id, pickup_year, pickup_month
