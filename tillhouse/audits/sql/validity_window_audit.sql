SELECT invoice_id, entity, entity_id, invoice_date,
    if(invoice_date < effective_from, 'too_early', 'too_late') AS problem,
    CAST(if(problem = 'too_early', effective_from - invoice_date, invoice_date - effective_to)
        AS INT) AS days_outside
FROM (
    SELECT *, 'customer' AS entity, customer_id AS entity_id
    FROM nds_invoice JOIN nds_customer USING (customer_id)
    UNION ALL BY NAME
    SELECT *, 'product' AS entity, product_id AS entity_id
    FROM nds_invoice JOIN nds_product USING (product_id)
)
WHERE invoice_date NOT BETWEEN effective_from AND effective_to
