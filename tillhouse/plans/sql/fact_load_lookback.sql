SELECT invoice_id,
    if(invoice_id IN (SELECT invoice_id FROM nds_invoice, load_mark WHERE invoice_date <= mark),
        'updated', 'inserted') AS action,
    date_id, quantity, total, coalesce(invoice_date <= mark, false) AS reopened
FROM (
    SELECT * FROM current_feed
    UNION ALL
    SELECT * FROM stored ANTI JOIN current_feed USING (invoice_id)
), load_mark
WHERE invoice_date <= '2030-01-01' AND (mark IS NULL OR invoice_date >= mark - 6)
