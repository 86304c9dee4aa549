WITH
invoices AS (SELECT *, if(feed_id IS NULL, 'nds_invoice', 'invoice_feed') AS origin FROM described),
orphans (table_name, column_name, missing_key) AS (
    SELECT origin, 'branch_id', branch_id FROM invoices WHERE branch_name IS NULL
    UNION ALL SELECT origin, 'customer_id', customer_id FROM invoices WHERE customer_type IS NULL
    UNION ALL SELECT origin, 'product_id', product_id FROM invoices WHERE unit_price IS NULL
    UNION ALL SELECT origin, 'invoice_date', date_id FROM invoices WHERE NOT in_calendar
    UNION ALL SELECT 'product_updates', 'product_id', product_id
    FROM (SELECT DISTINCT * FROM product_updates) ANTI JOIN nds_product USING (product_id)
    UNION ALL SELECT 'nds_product', 'product_line_id', product_line_id
    FROM products WHERE product_line_name IS NULL
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
