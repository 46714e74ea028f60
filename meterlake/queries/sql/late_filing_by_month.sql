-- uses: regular_trips
WITH filings AS (
    SELECT pickup_year, pickup_month,
           date_diff('month', pickup_date, make_date(source_year, source_month, 1)) AS months_late,
           count(*) AS trips, round(sum(total), 2)::DOUBLE AS revenue
    FROM regular_trips
    GROUP BY ALL
)
SELECT *, round((100 * sum(trips) OVER (same_month ORDER BY months_late)
                 / sum(trips) OVER same_month)::DECIMAL(30, 10), 2)::DOUBLE AS complete_pct
FROM filings
WINDOW same_month AS (PARTITION BY pickup_year, pickup_month)
