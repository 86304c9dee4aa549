WITH
branch_names AS (
    SELECT branch_name FROM nds_branch
    UNION SELECT branch_name FROM typed_sales WHERE branch_city IS NOT NULL
),
prices AS (
    SELECT unit_price FROM products WHERE product_line_name IS NOT NULL
    UNION SELECT unit_price FROM typed_sales
    WHERE product_line IS NOT NULL AND gross_margin_percentage IS NOT NULL
),
kinds AS (
    SELECT customer_type, gender FROM nds_customer
    UNION SELECT customer_type, gender FROM typed_sales
    WHERE customer_type IN ('Member', 'Normal') AND gender IN ('Male', 'Female')
),
checked AS (
    SELECT *, CASE
        WHEN regexp_matches(unreadable, 'unit_price|quantity|invoice_|rating') THEN 'unreadable'
        WHEN regexp_full_match(invoice_id, '\d{3}-\d{2}-\d{4}') IS NOT TRUE THEN 'bad_id'
        WHEN quantity IS NULL OR rating > 10 OR payment NOT IN ('Cash', 'Credit card', 'Ewallet')
            THEN 'constraint'
        WHEN NOT EXISTS (FROM branch_names b WHERE b.branch_name = s.branch_name)
            OR NOT EXISTS (FROM prices p WHERE p.unit_price = s.unit_price)
            OR NOT EXISTS (
                FROM kinds k WHERE k.customer_type = s.customer_type AND k.gender = s.gender)
            THEN 'no_match'
    END AS fault
    FROM typed_sales s
),
statuses AS (
    SELECT *, coalesce(fault, if(invoice_id IN (SELECT invoice_id FROM nds_invoice)
        OR row_id > min(row_id) OVER (PARTITION BY invoice_id, fault), 'duplicate', 'loaded'))
        AS status
    FROM checked
)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, status, count(*) AS sales,
    CAST(sum(quantity) AS BIGINT) AS units
FROM statuses
GROUP BY ALL
