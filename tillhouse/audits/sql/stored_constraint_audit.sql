WITH
texts AS (
    SELECT 'nds_invoice' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM nds_invoice
    UNION ALL BY NAME
    SELECT 'nds_customer' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM nds_customer
    UNION ALL BY NAME
    SELECT 'nds_branch' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM nds_branch
    UNION ALL BY NAME
    SELECT 'nds_product_line' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM nds_product_line
    UNION ALL BY NAME
    SELECT 'nds_product' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM nds_product
),
cells AS (
    FROM (SELECT effective_from AS since, * FROM texts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, since))))
),
rules (table_name, column_name, rule) AS (
    SELECT 'nds_' || name, name || '_id', unnest(['unique', 'not_null'])
    FROM unnest(['invoice', 'customer', 'branch', 'product_line', 'product']) t (name)
    UNION ALL SELECT 'nds_invoice', unnest(['customer_id', 'product_id', 'quantity']), 'not_null'
    UNION ALL SELECT 'nds_invoice', unnest(['invoice_id', 'payment', 'rating']), 'check'
    UNION ALL SELECT 'nds_customer', unnest(['customer_type', 'gender']), 'check'
    UNION ALL SELECT 'nds_customer',
        unnest(['customer_type', 'gender', 'effective_from', 'effective_to']), 'not_null'
    UNION ALL SELECT 'nds_branch', unnest(['branch_name', 'branch_city']), 'not_null'
    UNION ALL SELECT 'nds_product_line', 'product_line_name', 'not_null'
    UNION ALL SELECT 'nds_product', unnest([
        'product_line_id', 'unit_price', 'gross_margin_percentage', 'effective_from', 'effective_to'
    ]), 'not_null'
    UNION ALL SELECT unnest(['nds_customer', 'nds_product']), 'effective_to', 'validity'
)
SELECT table_name, column_name, rule, CASE rule
    WHEN 'unique' THEN count(cell) - count(DISTINCT cell)
    WHEN 'not_null' THEN count(cells.table_name) - count(cell)
    WHEN 'validity' THEN count(*) FILTER (cell < since)
    ELSE count(*) FILTER (NOT CASE column_name
        WHEN 'invoice_id' THEN regexp_full_match(cell, '\d{3}-\d{2}-\d{4}')
        WHEN 'payment' THEN cell IN ('Cash', 'Credit card', 'Ewallet')
        WHEN 'rating' THEN TRY_CAST(cell AS DOUBLE) <= 10
        WHEN 'customer_type' THEN cell IN ('Member', 'Normal')
        WHEN 'gender' THEN cell IN ('Male', 'Female')
    END)
END AS rows_failed
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
