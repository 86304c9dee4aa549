WITH priced AS (
    SELECT s.*, if(invoice_date BETWEEN effective_from AND effective_to, coalesce((
        SELECT arg_max(w.unit_price, changed_on) FROM price_winners w
        WHERE w.product_id = s.product_id AND changed_on <= invoice_date
    ), p.unit_price), NULL) AS price_as_of
    FROM stored s LEFT JOIN nds_product p USING (product_id)
)
SELECT invoice_id, product_id, invoice_date, price_as_of,
    CAST(CAST(quantity AS DECIMAL(20, 0)) * price_as_of * 1.05 AS DECIMAL(18, 4)) AS total_as_of,
    total AS total_stored, CAST(total_as_of - total AS DECIMAL(18, 4)) AS difference
FROM priced
