WITH fitting AS (
    SELECT row_id, product_id, product_line_name,
        product_line_name IS NOT DISTINCT FROM product_line AS same_line
    FROM typed_sales JOIN products USING (unit_price)
    WHERE product_line_name IS NOT NULL
    QUALIFY same_line = max(same_line) OVER (PARTITION BY row_id)
)
SELECT row_id,
    CASE max(same_line) WHEN true THEN 'line_and_price' WHEN false THEN 'price_only' ELSE 'none' END
        AS match_kind,
    count(product_id) AS candidates, min(product_id) AS product_id,
    arg_min(product_line_name, product_id) AS product_line_name
FROM raw_invoices LEFT JOIN fitting USING (row_id)
GROUP BY row_id
