SELECT CAST(received_at AS DATE) AS arrival_date, outcome, count(*) AS row_count
FROM typed_sales
GROUP BY ALL
