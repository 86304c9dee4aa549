WITH
afterwards AS (
    SELECT branch_id, invoice_date AS date, count(*) AS invoices,
        CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(total), 0) AS total
    FROM (
        SELECT * FROM current_feed
        UNION ALL
        SELECT * FROM stored ANTI JOIN current_feed USING (invoice_id)
    )
    WHERE in_calendar GROUP BY ALL
),
at_first AS (SELECT branch_id, invoice_date AS date, count(*) AS invoices FROM sales GROUP BY ALL)
SELECT a.*, coalesce(b.invoices, 0) AS invoices_before
FROM afterwards a
LEFT JOIN at_first b ON a.date = b.date AND a.branch_id IS NOT DISTINCT FROM b.branch_id
