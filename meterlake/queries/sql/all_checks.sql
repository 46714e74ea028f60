-- uses: dq_bronze, dq_silver, dq_gold
SELECT * FROM dq_bronze UNION ALL SELECT * FROM dq_silver UNION ALL SELECT * FROM dq_gold
