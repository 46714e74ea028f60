-- Each name of each header once, with the type of its first entry.
SELECT source_file, field.field_name AS column_name,
       first(field.field_type ORDER BY place) AS column_type
FROM (
    SELECT source_file, unnest(header_fields) AS field,
           generate_subscripts(header_fields, 1) AS place
    FROM source_files
)
WHERE field.field_name IS NOT NULL
GROUP BY ALL
