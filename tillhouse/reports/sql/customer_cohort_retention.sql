WITH
purchases AS (
    SELECT customer_id, min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', cohort_month, sale_month) AS months_since
    FROM sales
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(date_diff('month', cohort_month,
            (SELECT max(sale_month) FROM sales))))
            AS months_since
    FROM purchases GROUP BY cohort_month
)
SELECT cohort_month, CAST(months_since AS INT) AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(customer_id) AS invoices,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM grid LEFT JOIN purchases USING (cohort_month, months_since)
GROUP BY 1, 2, 3
