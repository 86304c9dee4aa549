WITH
totals AS (
    SELECT product_id, coalesce(sum(total), 0) AS total
    FROM nds_product LEFT JOIN sales USING (product_id) GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER w AS position, sum(total) OVER w - total AS earlier,
        sum(greatest(total, 0)) OVER () AS grand
    FROM totals WINDOW w AS (ORDER BY total DESC, product_id)
)
SELECT product_id, total, position,
    if(total > 0, CAST(earlier + total AS DOUBLE) / nullif(grand, 0), NULL) AS cumulative_share,
    CASE WHEN total <= 0 THEN 'none' WHEN earlier < 0.8 * grand THEN 'A'
        WHEN earlier < 0.95 * grand THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
