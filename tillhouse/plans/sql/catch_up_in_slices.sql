WITH slices AS (
    SELECT min(invoice_date) AS first_day, count(*) AS rows_loaded, sum(total) AS total,
        least(CAST(date_trunc('quarter', invoice_date) + INTERVAL 3 MONTH AS DATE) - 1,
            (SELECT max(invoice_date) FROM nds_invoice)) AS end_date
    FROM stored WHERE invoice_date IS NOT NULL
    GROUP BY date_trunc('quarter', invoice_date)
)
SELECT CAST(row_number() OVER w AS INT) AS round_no,
    coalesce(lag(end_date) OVER w + 1, first_day) AS start_date, end_date, rows_loaded,
    CAST(sum(rows_loaded) OVER w AS BIGINT) AS fact_rows, sum(total) OVER w AS fact_total
FROM slices
WINDOW w AS (ORDER BY end_date)
