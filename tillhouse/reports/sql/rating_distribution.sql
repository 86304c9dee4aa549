SELECT branch_city, product_line_name, count(*) AS invoices, count(rating) AS rated,
    avg(rating) AS avg_rating, stddev_samp(rating) AS sd_rating,
    list(rating ORDER BY rating NULLS LAST)[(rated + 9) // 10] AS p10_rating,
    list(rating ORDER BY rating NULLS LAST)[(rated + 1) // 2] AS median_rating,
    avg(CAST(rating < 5 AS INT)) AS low_share
FROM sales
GROUP BY 1, 2
