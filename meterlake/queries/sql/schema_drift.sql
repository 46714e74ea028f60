-- uses: header_columns
WITH steps AS (
    SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS previous_file
    FROM (SELECT DISTINCT source_file FROM header_columns)
    QUALIFY previous_file IS NOT NULL
), earlier AS (
    SELECT steps.*, column_name, column_type
    FROM steps JOIN header_columns ON header_columns.source_file = previous_file
), later AS (
    SELECT * FROM steps JOIN header_columns USING (source_file)
)
SELECT source_file, column_name, previous_file,
       CASE WHEN earlier.column_name IS NULL THEN 'added'
            WHEN later.column_name IS NULL THEN 'removed'
            ELSE 'retyped' END AS change_type,
       earlier.column_type AS old_type, later.column_type AS new_type
FROM earlier FULL JOIN later USING (source_file, previous_file, column_name)
WHERE change_type <> 'retyped' OR old_type IS DISTINCT FROM new_type
