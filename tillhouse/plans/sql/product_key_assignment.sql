WITH exported AS (
    SELECT product_line, t.unit_price, t.gross_margin_percentage, min(product_id) AS known_id,
        min(row_id) AS first_row_id
    FROM typed_sales t
    LEFT JOIN products p ON product_line_name = product_line AND p.unit_price = t.unit_price
        AND p.gross_margin_percentage = t.gross_margin_percentage
    WHERE product_line IS NOT NULL AND t.unit_price + t.gross_margin_percentage IS NOT NULL
    GROUP BY ALL
)
SELECT product_line, unit_price, gross_margin_percentage,
    coalesce(known_id, (SELECT coalesce(max(product_id), 0) FROM nds_product)
        + row_number() OVER (PARTITION BY known_id ORDER BY first_row_id)) AS product_id,
    known_id IS NULL AS is_new, first_row_id
FROM exported
