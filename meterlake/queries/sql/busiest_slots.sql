-- uses: gold_hourly_patterns
SELECT row_number() OVER (ORDER BY total_trips DESC, pickup_dow, pickup_hour)::INTEGER AS slot_rank,
       pickup_dow, pickup_hour, day_of_week_label, total_trips, avg_fare, avg_distance, avg_duration
FROM gold_hourly_patterns
QUALIFY slot_rank <= 5
