SELECT customer_id, ltv, customer_category,
    CASE WHEN ltv IS NULL THEN 'none' WHEN ltv = 50 THEN 'constant' ELSE customer_category END
        AS strict_category,
    ltv IS NULL OR ltv = 50 AS differs
FROM customers
