-- uses: gold_daily_revenue, gold_payment_analysis
WITH measured AS (
    SELECT count(*) AS dates,
           coalesce(sum(total_revenue::DECIMAL(30, 2)), 0)::DOUBLE AS revenue,
           coalesce(round(avg(avg_fare)::DECIMAL(30, 10), 2), 0)::DOUBLE AS fare,
           (SELECT count(*) FROM gold_payment_analysis) AS methods
    FROM gold_daily_revenue
)
SELECT check_name, 'gold' AS layer, if(passed, 'PASS', 'FAIL') AS status,
       metric::DOUBLE AS metric, threshold::DOUBLE AS threshold, message
FROM measured, LATERAL (VALUES
    ('daily_revenue_has_rows', dates >= 1, dates, 1, 'The number of days must be at least 1'),
    ('total_revenue_positive', revenue > 0, revenue, 0, 'Total revenue must be above 0'),
    ('avg_fare_reasonable_low', fare > 2, fare, 2, 'The mean of the daily fares must be above 2.0'),
    ('avg_fare_reasonable_high', fare < 200, fare, 200,
     'The mean of the daily fares must be below 200.0'),
    ('payment_analysis_has_types', methods >= 1, methods, 1,
     'The number of methods must be at least 1')
) AS checks (check_name, passed, metric, threshold, message)
