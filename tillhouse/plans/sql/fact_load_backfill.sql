WITH merged AS (SELECT * FROM current_feed WHERE invoice_date BETWEEN '2021-07-01' AND '2021-09-30')
SELECT * EXCLUDE (feed_id),
    if(invoice_id IN (SELECT invoice_id FROM nds_invoice), 'updated', 'inserted') AS action
FROM fact_rows SEMI JOIN merged USING (feed_id)
UNION ALL
SELECT * EXCLUDE (feed_id), 'kept'
FROM fact_rows ANTI JOIN merged USING (invoice_id)
WHERE feed_id IS NULL
