-- uses: typed_archive as raw_trips, silver_clean
SELECT * FROM silver_clean
