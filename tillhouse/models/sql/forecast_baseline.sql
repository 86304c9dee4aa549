-- Each city's actual revenue on the forecast days, and its mean on that weekday in eight weeks.
WITH daily AS (SELECT branch_city, invoice_date, sum(total) AS total FROM sales GROUP BY ALL)
SELECT branch_city, date, coalesce(sum(total) FILTER (invoice_date = date), 0),
    greatest(0, sum(total) FILTER (
        invoice_date BETWEEN '2021-10-09' AND '2021-12-03' AND isodow(invoice_date) = day) / 8)
FROM daily, calendar
WHERE branch_city IS NOT NULL AND date BETWEEN '2021-12-04' AND '2021-12-31'
GROUP BY ALL HAVING min(invoice_date) < '2021-12-04'
