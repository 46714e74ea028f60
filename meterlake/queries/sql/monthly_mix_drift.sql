-- uses: regular_trips
WITH observations AS (
    SELECT dense_rank() OVER (ORDER BY source_year, source_month) AS step, source_year, source_month,
           unnest(['payment_type_label', 'distance_band', 'pickup_hour', 'pickup_location_id'])
               AS dimension,
           unnest([payment_type_label, distance_band, pickup_hour::VARCHAR,
                   pickup_location_id::VARCHAR]) AS category
    FROM regular_trips
), steps AS (
    SELECT DISTINCT step, source_year, source_month FROM observations WHERE step > 1
), shares AS (
    SELECT steps.source_year, steps.source_month, dimension,
           count(*) FILTER (observations.step = steps.step) AS later,
           count(*) FILTER (observations.step < steps.step) AS earlier,
           (later + 1) / (sum(later) OVER pair + count(*) OVER pair) AS p,
           (earlier + 1) / (sum(earlier) OVER pair + count(*) OVER pair) AS q
    FROM steps JOIN observations ON observations.step BETWEEN steps.step - 1 AND steps.step
    GROUP BY steps.source_year, steps.source_month, dimension, category
    WINDOW pair AS (PARTITION BY steps.source_year, steps.source_month, dimension)
)
SELECT source_year, source_month, dimension, count(*) AS categories,
       sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
