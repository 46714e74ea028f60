-- uses: stream_feed_parse
SELECT vendor_id, count(*) AS messages,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(delay))[(9 * count(*) + 9) // 10] AS p90_seconds,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_seconds
FROM (
    SELECT vendor_id, (floor(epoch(received_at)) - epoch(tpep_dropoff_datetime))::BIGINT AS delay
    FROM stream_feed_parse
)
WHERE delay IS NOT NULL
GROUP BY vendor_id
