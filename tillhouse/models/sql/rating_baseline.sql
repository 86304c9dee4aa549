-- Later sales with the rating that branch and line means predict, and the range of known ratings.
WITH known AS (SELECT * FROM sales WHERE invoice_date < '2021-07-01')
SELECT invoice_id, rating,
    coalesce((SELECT avg(rating) FROM known k WHERE k.branch_id = s.branch_id), mean)
    + coalesce((SELECT avg(rating) FROM known k WHERE k.product_line_id = s.product_line_id), mean)
    - mean, lowest, highest
FROM sales s, (SELECT avg(rating) AS mean, min(rating) AS lowest, max(rating) AS highest FROM known)
WHERE invoice_date >= '2021-07-01'
