SELECT payment_type, count(*) AS row_count FROM raw_trips GROUP BY payment_type
