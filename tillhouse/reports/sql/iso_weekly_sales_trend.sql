WITH weeks AS (
    SELECT product_line_name, CAST(isoyear(invoice_date) AS INT) AS year,
        CAST(week(invoice_date) AS INT) AS week_number,
        CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, count(*) AS invoices,
        sum(total) AS total
    FROM sales GROUP BY ALL
)
SELECT w.*, p.total AS previous_total, CAST(w.total AS DOUBLE) / nullif(p.total, 0) AS week_ratio
FROM weeks w
LEFT JOIN weeks p ON p.product_line_name IS NOT DISTINCT FROM w.product_line_name
    AND p.week_start = w.week_start - 7
