WITH
items AS (
    SELECT *, count(*) OVER (PARTITION BY line) AS baskets
    FROM (
        SELECT DISTINCT customer_id, sale_month, product_line_name AS line
        FROM sales WHERE quantity > 0 AND product_line_name IS NOT NULL
    )
),
everything AS (SELECT count(DISTINCT (customer_id, sale_month)) AS n FROM items)
SELECT a.line AS line_a, b.line AS line_b, a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) AS baskets_both, count(*) / n AS support, count(*) / a.baskets AS confidence,
    count(*) / a.baskets * n / b.baskets AS lift
FROM items a JOIN items b USING (customer_id, sale_month), everything
WHERE a.line <> b.line
GROUP BY 1, 2, 3, 4, n
