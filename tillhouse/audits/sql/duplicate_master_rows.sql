WITH master_rows AS (
    SELECT 'branch' AS entity, branch_id AS id, [branch_name, branch_city] AS traits,
        (SELECT count(*) FROM stored s WHERE s.branch_id = m.branch_id) AS invoices
    FROM nds_branch m
    UNION ALL
    SELECT 'product_line', product_line_id, [product_line_name],
        (SELECT count(*) FROM stored s WHERE s.product_line_id = m.product_line_id)
    FROM nds_product_line m
    UNION ALL
    SELECT 'product', product_id,
        [concat_ws(' ', product_line_id, unit_price, gross_margin_percentage)],
        (SELECT count(*) FROM stored s WHERE s.product_id = m.product_id)
    FROM nds_product m
)
SELECT entity, id, min(id) OVER alike AS keep_id, count(*) OVER alike AS copies, invoices
FROM master_rows
WINDOW alike AS (PARTITION BY entity, traits)
QUALIFY id > keep_id
