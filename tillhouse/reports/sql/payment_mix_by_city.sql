SELECT branch_city, sale_month AS month, count(*) AS invoices,
    coalesce(sum(total) FILTER (payment = 'Cash'), 0) AS cash_total,
    coalesce(sum(total) FILTER (payment = 'Credit card'), 0) AS card_total,
    coalesce(sum(total) FILTER (payment = 'Ewallet'), 0) AS ewallet_total,
    coalesce(sum(total), 0) - cash_total - card_total - ewallet_total AS other_total,
    count(*) FILTER (payment IN ('Credit card', 'Ewallet'))
        / nullif(count(*) FILTER (payment IN ('Cash', 'Credit card', 'Ewallet')), 0)
            AS cashless_share
FROM sales
GROUP BY 1, 2
