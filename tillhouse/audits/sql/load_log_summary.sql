WITH
runs AS (
    SELECT *, count(*) OVER (PARTITION BY date_trunc('month', load_date), status) AS frequency
    FROM load_log
),
months AS (
    SELECT CAST(date_trunc('month', load_date) AS DATE) AS month, count(*) AS runs,
        count(*) FILTER (status = 'ok') AS ok_runs, count(*) FILTER (status <> 'ok') AS failed_runs,
        count(*) FILTER (status = 'ok' AND (start_date_nds <= end_date_nds) IS NOT TRUE)
            AS empty_ok_runs,
        first(status ORDER BY frequency DESC, status) FILTER (status <> 'ok') AS top_error
    FROM runs GROUP BY 1
),
marked AS (
    SELECT *, (
        SELECT max(end_date_nds) FROM load_log WHERE status = 'ok' AND load_date <= last_day(month)
    ) AS loaded_through
    FROM months
)
SELECT *, (
    SELECT count(*) FROM nds_invoice
    WHERE invoice_date <= last_day(month) AND (invoice_date > loaded_through) IS NOT FALSE
) AS invoices_waiting
FROM marked
