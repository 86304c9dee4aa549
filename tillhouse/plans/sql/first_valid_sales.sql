-- The sales that a build loads, from either source, with what the mart must show of them.
SELECT *, if(file_name IS NULL, 'raw', 'csv') AS source,
    quantity * CAST(unit_price AS DECIMAL(20, 2)) * 1.05 AS total
FROM typed_text LEFT JOIN calendar ON date = invoice_date
WHERE unreadable = '' AND regexp_full_match(invoice_id, '\d{3}-\d{2}-\d{4}')
    AND branch_name || branch_city || product_line IS NOT NULL
    AND unit_price + quantity + gross_margin_percentage IS NOT NULL
    AND customer_type IN ('Member', 'Normal') AND gender IN ('Male', 'Female')
    AND coalesce(payment, 'Cash') IN ('Cash', 'Credit card', 'Ewallet')
    AND coalesce(rating, 0) <= 10
QUALIFY row_number() OVER (PARTITION BY source, invoice_id ORDER BY row_id, file_name, line_no) = 1
