SELECT branch_id, invoice_date + to_hours(hour) AS hour_start, count(*) AS invoices,
    CAST(sum(quantity) AS BIGINT) AS units, sum(total) AS total
FROM sales
WHERE hour IS NOT NULL
GROUP BY ALL
