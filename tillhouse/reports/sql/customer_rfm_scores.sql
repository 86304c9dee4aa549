WITH buyers AS (
    SELECT customer_id,
        CAST(max(max(invoice_date)) OVER () - max(invoice_date) AS INT) AS recency_days,
        count(*) AS invoices, coalesce(sum(total), 0) AS total
    FROM sales GROUP BY customer_id
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT)
        AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INT) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS INT) AS m_score
FROM buyers
