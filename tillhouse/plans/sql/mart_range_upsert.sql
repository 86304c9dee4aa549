WITH merged AS (SELECT * FROM current_feed WHERE invoice_date BETWEEN '2021-10-01' AND '2021-12-31')
SELECT * EXCLUDE (feed_id),
    if(invoice_id IN (SELECT invoice_id FROM sales), 'updated', 'inserted') AS action
FROM mart_rows SEMI JOIN merged USING (feed_id)
UNION ALL
SELECT * EXCLUDE (feed_id), 'kept'
FROM mart_rows ANTI JOIN merged USING (invoice_id)
WHERE feed_id IS NULL
