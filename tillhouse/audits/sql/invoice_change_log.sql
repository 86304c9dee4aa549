WITH
chained AS (
    SELECT *, lag(v) OVER w AS p, count(feed_id) OVER w AS number
    FROM (SELECT * FROM nds_invoice UNION ALL BY NAME SELECT * FROM feed) v
    WHERE invoice_id IS NOT NULL
    WINDOW w AS (PARTITION BY invoice_id ORDER BY feed_id NULLS FIRST)
),
compared AS (
    SELECT *, concat_ws(',',
        if(branch_id IS DISTINCT FROM p.branch_id, 'branch_id', NULL),
        if(customer_id IS DISTINCT FROM p.customer_id, 'customer_id', NULL),
        if(product_id IS DISTINCT FROM p.product_id, 'product_id', NULL),
        if(quantity IS DISTINCT FROM p.quantity, 'quantity', NULL),
        if(invoice_date IS DISTINCT FROM p.invoice_date, 'invoice_date', NULL),
        if(invoice_time IS DISTINCT FROM p.invoice_time, 'invoice_time', NULL),
        if(payment IS DISTINCT FROM p.payment, 'payment', NULL),
        if(rating IS DISTINCT FROM p.rating, 'rating', NULL)) AS unequal
    FROM chained WHERE feed_id IS NOT NULL
)
SELECT feed_id, invoice_id, CAST(number AS INT) AS version_no,
    if(p IS NULL, 'new', if(unequal = '', 'same', 'changed')) AS change_kind,
    if(change_kind = 'changed', unequal, NULL) AS changed_columns,
    CAST(coalesce(quantity, 0) AS BIGINT) - coalesce(p.quantity, 0) AS quantity_delta
FROM compared
