SELECT product_id, coalesce(u.unit_price, p.unit_price) AS unit_price,
    coalesce(u.gross_margin_percentage, p.gross_margin_percentage) AS gross_margin_percentage,
    coalesce(changed_on, effective_from) AS as_of, update_id AS last_update_id
FROM nds_product p
LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM price_winners ORDER BY changed_on DESC) u
    USING (product_id)
