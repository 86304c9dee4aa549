SELECT branch_city, CAST(isodow(invoice_date) AS INT) AS day, hour, count(*) AS invoices,
    CAST(sum(quantity) AS BIGINT) AS units,
    count(*) / sum(count(*)) OVER (PARTITION BY branch_city) AS city_share,
    CAST(rank() OVER (PARTITION BY branch_city ORDER BY count(*) DESC) AS INT) AS busy_rank
FROM sales
WHERE hour IS NOT NULL
GROUP BY 1, 2, 3
