-- The branches, lines and products that the export adds to the stored ones.
WITH
old_products AS (SELECT *, product_line_name AS product_line FROM products),
new_lines AS (
    SELECT (SELECT coalesce(max(product_line_id), 0) FROM nds_product_line)
        + row_number() OVER (ORDER BY min(row_id)) AS id, product_line
    FROM typed_sales ANTI JOIN nds_product_line ON product_line = product_line_name
    WHERE product_line IS NOT NULL GROUP BY product_line
)
SELECT 'branch', (SELECT coalesce(max(branch_id), 0) FROM nds_branch)
    + row_number() OVER (ORDER BY min(row_id)), branch_name, branch_city, NULL, NULL, NULL, NULL
FROM typed_sales ANTI JOIN nds_branch USING (branch_name, branch_city)
WHERE branch_name || branch_city IS NOT NULL GROUP BY branch_name, branch_city
UNION ALL
SELECT 'product_line', id, NULL, NULL, product_line, NULL, NULL, NULL FROM new_lines
UNION ALL
SELECT 'product', (SELECT coalesce(max(product_id), 0) FROM old_products)
    + row_number() OVER (ORDER BY min(row_id)), NULL, NULL, NULL, min(id), unit_price,
    gross_margin_percentage
FROM typed_sales JOIN (FROM new_lines UNION ALL FROM nds_product_line) USING (product_line)
ANTI JOIN old_products USING (product_line, unit_price, gross_margin_percentage)
WHERE unit_price + gross_margin_percentage IS NOT NULL
GROUP BY product_line, unit_price, gross_margin_percentage
