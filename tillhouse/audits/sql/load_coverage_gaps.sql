WITH
days AS (
    SELECT CAST(unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))
        AS DATE) AS day
    FROM nds_invoice
),
uncovered AS (
    SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INT) AS stretch
    FROM days
    WHERE NOT EXISTS (
        FROM load_log WHERE status = 'ok' AND day BETWEEN start_date_nds AND end_date_nds
    )
)
SELECT min(day) AS gap_start, max(day) AS gap_end, CAST(count(DISTINCT day) AS INT) AS days,
    count(invoice_id) AS invoices,
    coalesce(min(day) <= (SELECT mark FROM load_mark), false) AS behind_mark
FROM uncovered LEFT JOIN nds_invoice ON invoice_date = day
GROUP BY stretch
