-- uses: silver_clean
WITH delivered AS (
    SELECT DISTINCT make_date(source_year, source_month, 1) AS month FROM raw_trips
), calendar AS (
    SELECT unnest(generate_series(min(month), last_day(max(month)), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM delivered
), days AS (
    SELECT pickup_date, count(*) AS n FROM silver_clean GROUP BY pickup_date
), recent AS (
    SELECT calendar.pickup_date, n
    FROM calendar JOIN days ON days.pickup_date < calendar.pickup_date
        AND dayofweek(days.pickup_date) = dayofweek(calendar.pickup_date)
    WHERE date_trunc('month', days.pickup_date) IN (FROM delivered)
    QUALIFY row_number() OVER (PARTITION BY calendar.pickup_date ORDER BY days.pickup_date DESC) <= 4
), baselines AS (
    SELECT pickup_date, median(n) AS usual_trips FROM recent GROUP BY pickup_date
)
SELECT pickup_date, coalesce(n, 0) AS trips, usual_trips,
       CASE WHEN calendar.pickup_date IS NULL THEN 'stray'
            WHEN usual_trips IS NULL THEN 'no_baseline'
            WHEN trips < 0.75 * usual_trips THEN 'low'
            WHEN trips > 1.25 * usual_trips THEN 'high' ELSE 'usual' END AS status
FROM calendar FULL JOIN days USING (pickup_date) LEFT JOIN baselines USING (pickup_date)
