SELECT dimension, id, customer_type, gender, customer_category, branch_name, branch_city,
    name_too_long, product_line_name, effective_from, effective_to
FROM (
    SELECT 'customer' AS dimension, customer_id AS id, * FROM customers
    UNION ALL BY NAME
    SELECT 'branch' AS dimension, branch_id AS id, *,
        length(rtrim(branch_name, ' ')) > 1 AS name_too_long
    FROM nds_branch
    UNION ALL BY NAME
    SELECT 'product' AS dimension, product_id AS id, * FROM products
)
