WITH
states AS (
    SELECT product_id, changed_on AS since, unit_price, gross_margin_percentage FROM price_winners
    UNION ALL
    SELECT product_id, effective_from, unit_price, gross_margin_percentage
    FROM nds_product p
    ANTI JOIN price_winners w ON w.product_id = p.product_id AND changed_on = effective_from
),
changes AS (
    SELECT * FROM states
    QUALIFY (unit_price, gross_margin_percentage) IS DISTINCT FROM
        lag((unit_price, gross_margin_percentage)) OVER (PARTITION BY product_id ORDER BY since)
)
SELECT product_id, since AS effective_from,
    coalesce(lead(since) OVER (PARTITION BY product_id ORDER BY since) - 1, effective_to)
        AS effective_to,
    product_line_id, s.unit_price, s.gross_margin_percentage
FROM changes s JOIN nds_product USING (product_id)
