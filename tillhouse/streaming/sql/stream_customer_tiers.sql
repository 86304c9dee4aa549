SELECT customer_id, count(invoice_id) AS invoices, ltv, max(invoice_date) AS last_date,
    customer_category
FROM customers LEFT JOIN nds_invoice USING (customer_id)
GROUP BY ALL
