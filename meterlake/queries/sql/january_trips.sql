-- uses: regular_trips
SELECT * FROM regular_trips WHERE pickup_year = 2024 AND pickup_month = 1
