WITH winners AS (
    SELECT * EXCLUDE (feed_id, received_at, reasons) FROM checked_feed WHERE reasons = ''
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY invoice_id)
)
SELECT w.*,
    if(i.invoice_id IS NULL, 'inserted', if(w IS NOT DISTINCT FROM i, 'unchanged', 'updated'))
        AS action
FROM winners w LEFT JOIN nds_invoice i ON i.invoice_id = w.invoice_id
UNION ALL
SELECT *, 'kept' FROM nds_invoice ANTI JOIN winners USING (invoice_id)
