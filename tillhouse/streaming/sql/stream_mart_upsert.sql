SELECT invoice_id, feed_id, branch_name, branch_city, customer_type, customer_gender,
    product_line_name, date, quantity, total, payment, rating
FROM mart_rows
WHERE feed_id IS NOT NULL AND invoice_id IS NOT NULL
QUALIFY feed_id = max(feed_id) OVER (PARTITION BY invoice_id)
