WITH changes AS (
    SELECT product_id, changed_on, w.unit_price AS new_price,
        coalesce(lag(w.unit_price) OVER (PARTITION BY product_id ORDER BY changed_on), p.unit_price)
            AS old_price
    FROM price_winners w JOIN nds_product p USING (product_id)
)
SELECT c.product_id, changed_on, old_price, new_price,
    CAST(coalesce(sum(quantity) FILTER (invoice_date < changed_on), 0) AS BIGINT) AS units_before,
    CAST(coalesce(sum(quantity) FILTER (invoice_date >= changed_on), 0) AS BIGINT) AS units_after,
    if(units_before > 0, units_after / nullif(units_before, 0), NULL) AS units_ratio
FROM changes c
LEFT JOIN nds_invoice i ON i.product_id = c.product_id
    AND invoice_date BETWEEN changed_on - 28 AND changed_on + 27
WHERE old_price <> new_price
GROUP BY 1, 2, 3, 4
