SELECT CAST(3 - grouping(branch_city) - grouping(branch_name) - grouping(product_line_name) AS INT)
        AS depth,
    branch_city, branch_name, product_line_name, count(*) AS invoices,
    CAST(sum(quantity) AS BIGINT) AS units, sum(total) AS total
FROM sales
GROUP BY ROLLUP (branch_city, branch_name, product_line_name)
HAVING invoices > 0
