SELECT sale_month AS month, type_as_of, customer_type AS stored_type, count(*) AS invoices,
    CAST(sum(quantity) AS BIGINT) AS units, sum(total) AS total
FROM (
    SELECT s.*, if(invoice_date BETWEEN effective_from AND effective_to, coalesce((
        SELECT arg_max(w.customer_type, changed_on) FROM customer_winners w
        WHERE w.customer_id = s.customer_id AND changed_on <= invoice_date
    ), c.customer_type), NULL) AS type_as_of
    FROM sales s LEFT JOIN nds_customer c USING (customer_id)
)
GROUP BY ALL
