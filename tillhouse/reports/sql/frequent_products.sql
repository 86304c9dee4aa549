SELECT CAST(year(invoice_date) AS INT) AS calendar_year, product_id, count(*) AS invoices,
    CAST(sum(count(*)) OVER (PARTITION BY calendar_year) AS BIGINT) AS year_invoices
FROM sales
GROUP BY 1, 2
QUALIFY invoices * 200 >= year_invoices
