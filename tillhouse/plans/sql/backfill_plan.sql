WITH
wanted AS (
    FROM current_feed
    UNION ALL
    FROM stored ANTI JOIN current_feed USING (invoice_id)
),
either AS (
    SELECT * EXCLUDE (feed_id), true AS is_wanted FROM wanted
    UNION ALL
    SELECT * EXCLUDE (feed_id), false FROM stored
),
stale AS (
    SELECT DISTINCT invoice_date FROM either, load_mark WHERE invoice_date <= mark
    GROUP BY invoice_id, branch_id, customer_id, product_id, quantity, invoice_date, invoice_time,
        payment, rating
    HAVING count(*) = 1
)
SELECT sale_month AS month, min(invoice_date) AS start_date, max(invoice_date) AS end_date,
    count(DISTINCT invoice_date) AS stale_days, count(*) FILTER (is_wanted) AS invoices,
    count(*) FILTER (NOT is_wanted) AS fact_rows
FROM either SEMI JOIN stale USING (invoice_date)
GROUP BY sale_month
