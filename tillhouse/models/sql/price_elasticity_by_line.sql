SELECT product_line_name, count(*) AS observations,
    if(count(DISTINCT unit_price) > 1, regr_slope(y, x), NULL) AS elasticity,
    if(count(DISTINCT unit_price) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1, corr(y, x) ** 2, NULL)
        AS r_squared
FROM (SELECT *, ln(quantity) AS y, ln(unit_price) AS x
    FROM sales WHERE quantity > 0 AND unit_price > 0)
GROUP BY product_line_name
