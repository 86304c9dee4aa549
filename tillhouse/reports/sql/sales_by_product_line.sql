SELECT product_line_name, count(*) AS invoices, CAST(sum(quantity) AS BIGINT) AS units,
    sum(cogs) AS cogs, sum(tax) AS tax, sum(total) AS total, sum(gross_income) AS gross_income,
    avg(rating) AS avg_rating,
    CAST(sum(total) AS DOUBLE) / (SELECT nullif(sum(total), 0) FROM sales) AS total_share
FROM sales
GROUP BY product_line_name
