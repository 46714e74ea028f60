-- uses: regular_trips as counted_trips, aggregate_sizes
SELECT * FROM aggregate_sizes
