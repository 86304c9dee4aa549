SELECT invoice_id, count(*) AS copies,
    count(DISTINCT [branch_name, branch_city, customer_type, gender, product_line, unit_price,
        quantity, invoice_date, invoice_time, payment, gross_margin_percentage, rating
    ]) AS versions,
    if(versions = 1, 'resent', 'conflict') AS kind, min(row_id) AS first_row_id,
    max(row_id) AS last_row_id
FROM raw_invoices
WHERE invoice_id <> ''
GROUP BY invoice_id
HAVING copies > 1
