WITH compared AS (
    SELECT row_id, t.invoice_id IS NULL AS no_id, s.invoice_id IS NULL AS not_loaded, concat_ws(',',
        if(t.unit_price IS DISTINCT FROM s.unit_price, 'unit_price', NULL),
        if(t.quantity IS DISTINCT FROM s.quantity, 'quantity', NULL),
        if(t.invoice_date IS DISTINCT FROM s.invoice_date, 'invoice_date', NULL),
        if(t.invoice_time IS DISTINCT FROM s.invoice_time, 'invoice_time', NULL),
        if(t.payment IS DISTINCT FROM s.payment, 'payment', NULL),
        if(t.rating IS DISTINCT FROM s.rating, 'rating', NULL)) AS unequal
    FROM typed_sales t LEFT JOIN stored s ON s.invoice_id = t.invoice_id
)
SELECT row_id, invoice_id,
    CASE WHEN no_id THEN 'no_id' WHEN not_loaded THEN 'not_loaded' WHEN unequal = '' THEN 'same'
        ELSE 'differs' END AS status,
    if(status = 'differs', unequal, NULL) AS differing
FROM raw_invoices JOIN compared USING (row_id)
