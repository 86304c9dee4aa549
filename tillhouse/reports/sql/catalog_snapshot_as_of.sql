WITH
so_far AS (SELECT * FROM price_updates WHERE changed_on <= '2020-12-31'),
known_now AS (
    SELECT DISTINCT ON (product_id) * FROM so_far ORDER BY changed_on DESC, update_id DESC
),
known_then AS (
    SELECT DISTINCT ON (product_id) * FROM so_far WHERE received_at < '2021-01-01'
    ORDER BY changed_on DESC, update_id DESC
)
SELECT product_id, product_line_name, coalesce(t.unit_price, p.unit_price) AS price_known_then,
    coalesce(t.gross_margin_percentage, p.gross_margin_percentage) AS margin_known_then,
    coalesce(n.unit_price, p.unit_price) AS price_known_now,
    coalesce(n.gross_margin_percentage, p.gross_margin_percentage) AS margin_known_now,
    price_known_then <> price_known_now OR margin_known_then <> margin_known_now AS restated
FROM products p
LEFT JOIN known_then t USING (product_id)
LEFT JOIN known_now n USING (product_id)
WHERE DATE '2020-12-31' BETWEEN effective_from AND effective_to
