WITH
days AS (
    SELECT branch_city,
        CAST(unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY)) AS DATE)
            AS date
    FROM sales GROUP BY branch_city
),
series AS (
    SELECT d.branch_city, date, count(invoice_id) AS invoices, coalesce(sum(total), 0) AS total
    FROM days d
    LEFT JOIN sales s ON invoice_date = date AND s.branch_city IS NOT DISTINCT FROM d.branch_city
    GROUP BY ALL
)
SELECT *, if(count(*) OVER week = 7, avg(total) OVER week, NULL) AS avg_7d,
    if(count(*) OVER four_weeks = 28, avg(total) OVER four_weeks, NULL) AS avg_28d,
    sum(total) OVER (PARTITION BY branch_city ORDER BY date) AS running_total
FROM series
WINDOW week AS (PARTITION BY branch_city ORDER BY date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY branch_city ORDER BY date ROWS 27 PRECEDING)
