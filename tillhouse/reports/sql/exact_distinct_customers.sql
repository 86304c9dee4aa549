-- The exact figures that the buyer sketches estimate.
SELECT ['city_month', 'city', 'month', 'all'][grouping(branch_city, sale_month) + 1],
    branch_city, sale_month, count(*), count(DISTINCT customer_id)
FROM sales GROUP BY CUBE (branch_city, sale_month)
