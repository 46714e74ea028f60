-- uses: silver_clean, cleaned_layer_checks
SELECT * FROM cleaned_layer_checks
