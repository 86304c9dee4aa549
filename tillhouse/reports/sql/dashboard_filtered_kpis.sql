SELECT period, count(invoice_id) AS invoices, count(DISTINCT customer_id) AS buyers,
    count(DISTINCT branch_id) AS branches, CAST(sum(quantity) AS BIGINT) AS units,
    sum(total) AS total,
    avg(total) AS avg_total, avg(rating) AS avg_rating
FROM (VALUES ('current', 2021), ('year_before', 2020)) AS periods (period, year)
LEFT JOIN stored ON year(invoice_date) = year AND quarter(invoice_date) = 4
    AND customer_type = 'Member' AND payment IN ('Credit card', 'Ewallet')
GROUP BY period
