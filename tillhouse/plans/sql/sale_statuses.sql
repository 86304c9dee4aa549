-- Each exported sale's status and values in an invoice load, without the keys drawn at random.
WITH checked AS (
    SELECT *, CASE
        WHEN regexp_matches(unreadable, 'unit_price|quantity|invoice_|rating') THEN 'unreadable'
        WHEN regexp_full_match(invoice_id, '\d{3}-\d{2}-\d{4}') IS NOT TRUE THEN 'bad_id'
        WHEN quantity IS NULL OR rating > 10 OR payment NOT IN ('Cash', 'Credit card', 'Ewallet')
            THEN 'constraint'
        WHEN NOT EXISTS (FROM nds_branch b WHERE b.branch_name = s.branch_name)
            OR NOT EXISTS (
                FROM nds_customer c WHERE c.customer_type = s.customer_type AND c.gender = s.gender)
            OR NOT EXISTS (
                FROM products p WHERE p.unit_price = s.unit_price AND product_line_name IS NOT NULL)
            THEN 'no_match'
    END AS fault
    FROM typed_sales s
)
SELECT row_id, coalesce(fault, if(invoice_id IN (SELECT invoice_id FROM nds_invoice)
        OR row_id > min(row_id) OVER (PARTITION BY invoice_id, fault), 'duplicate', 'loaded')),
    invoice_id, quantity, invoice_date, invoice_time, payment, rating
FROM checked
