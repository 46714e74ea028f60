-- uses: derived_measures as column_values, column_statistics
SELECT * FROM column_statistics
