SELECT branch_id, calendar_year,
    CAST(row_number() OVER (
        PARTITION BY branch_id, calendar_year ORDER BY gross_income DESC, product_id
    ) AS INT) AS position,
    product_id, product_line_name, units, gross_income
FROM (
    SELECT branch_id, CAST(year(invoice_date) AS INT) AS calendar_year, product_id,
        product_line_name,
        CAST(sum(quantity) AS BIGINT) AS units, sum(gross_income) AS gross_income
    FROM sales WHERE branch_id IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 5
