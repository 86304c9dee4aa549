SELECT CAST(grouping(customer_type, customer_gender, customer_category) AS INT) AS rolled_up,
    customer_type, customer_gender, customer_category, count(*) AS invoices,
    count(DISTINCT customer_id) AS buyers, sum(total) AS total, avg(total) AS avg_total
FROM sales
GROUP BY CUBE (customer_type, customer_gender, customer_category)
HAVING invoices > 0
