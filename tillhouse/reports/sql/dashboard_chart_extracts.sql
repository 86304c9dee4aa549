SELECT point[1] AS chart, point[2] AS label, point[3] AS series, count(*) AS invoices,
    CAST(sum(quantity) AS BIGINT) AS units, sum(total) AS total, sum(gross_income) AS gross_income,
    avg(rating) AS avg_rating
FROM (
    SELECT *, unnest([
        ['headline'],
        ['monthly_sales', CAST(sale_month AS VARCHAR)],
        ['sales_by_weekday', CAST(day AS VARCHAR), CAST(holiday AS VARCHAR)],
        ['sales_by_hour', CAST(hour AS VARCHAR)],
        ['sales_by_branch', branch_city, branch_name],
        ['sales_by_product_line', product_line_name, customer_gender],
        ['sales_by_payment', payment],
        ['sales_by_customer_tier', customer_category, customer_type]
    ]) AS point
    FROM sales JOIN calendar ON date = invoice_date
)
GROUP BY ALL
