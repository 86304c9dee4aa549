WITH
dependencies (number, determinant, dependent) AS (
    VALUES (1, 'branch_name', 'branch_city'), (2, 'unit_price', 'product_line'),
        (3, 'product_line', 'gross_margin_percentage'),
        (4, 'product_line,unit_price', 'gross_margin_percentage'),
        (5, 'invoice_id', 'customer_type'), (6, 'invoice_id', 'gender')
),
texts AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM typed_sales),
observations (number, cause, effect) AS (
    SELECT 1, branch_name, branch_city FROM texts
    UNION ALL SELECT 2, unit_price, product_line FROM texts
    UNION ALL SELECT 3, product_line, gross_margin_percentage FROM texts
    UNION ALL SELECT 4, unit_price || ' ' || product_line, gross_margin_percentage FROM texts
    UNION ALL SELECT 5, invoice_id, customer_type FROM texts
    UNION ALL SELECT 6, invoice_id, gender FROM texts
),
causes AS (
    SELECT number, count(*) AS used, count(DISTINCT effect) AS effects,
        list_max(map_values(histogram(effect))) AS agreeing
    FROM observations WHERE cause IS NOT NULL AND effect IS NOT NULL
    GROUP BY number, cause
)
SELECT determinant, dependent, CAST(coalesce(sum(used), 0) AS BIGINT) AS rows_used,
    count(used) AS group_count, count(*) FILTER (effects > 1) AS broken_groups,
    CAST(coalesce(sum(used - agreeing), 0) AS BIGINT) AS rows_in_conflict,
    rows_in_conflict = 0 AS holds
FROM dependencies LEFT JOIN causes USING (number)
GROUP BY determinant, dependent
