-- uses: typed_trips as trips, derived_trips, cleaned_layer_checks
SELECT * FROM cleaned_layer_checks
