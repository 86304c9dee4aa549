SELECT feed_id, invoice_id, outcome = '' AS accepted, outcome AS reasons
FROM (
    SELECT *, if(reasons = '' AND (
        invoice_id IN (SELECT invoice_id FROM nds_invoice)
        OR feed_id > min(feed_id) OVER (PARTITION BY invoice_id, reasons)
    ), 'duplicate', reasons) AS outcome
    FROM checked_feed
)
