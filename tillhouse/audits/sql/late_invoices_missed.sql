SELECT invoice_date, count(*) AS missed_rows, count(DISTINCT invoice_id) AS missed_invoices,
    count(DISTINCT invoice_id) FILTER (invoice_id NOT IN (SELECT invoice_id FROM nds_invoice))
        AS new_invoices,
    CAST(max(received_on - invoice_date) AS INT) AS max_days_late
FROM (SELECT *, CAST(received_at AS DATE) AS received_on FROM feed)
WHERE invoice_date <= (
    SELECT max(end_date_nds) FROM load_log WHERE status = 'ok' AND load_date <= received_on
)
GROUP BY invoice_date
