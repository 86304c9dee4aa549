WITH months AS (
    SELECT branch_id, sale_month AS month, branch_name, branch_city, count(*) AS invoices,
        sum(cogs) AS cogs, sum(tax) AS tax, sum(total) AS total
    FROM sales GROUP BY ALL
)
SELECT m.*, sum(m.total) OVER (PARTITION BY m.branch_id, year(m.month) ORDER BY m.month)
    AS total_ytd,
    b.total AS total_year_before, CAST(m.total AS DOUBLE) / nullif(b.total, 0) AS year_ratio
FROM months m
LEFT JOIN months b ON b.branch_id IS NOT DISTINCT FROM m.branch_id
    AND b.month + INTERVAL 1 YEAR = m.month
