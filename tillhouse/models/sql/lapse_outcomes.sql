-- Each earlier buyer's recency, and whether they then bought nothing for half a year.
SELECT customer_id,
    DATE '2021-07-01' - max(invoice_date) FILTER (invoice_date < '2021-07-01') AS age,
    count(*) FILTER (invoice_date BETWEEN '2021-07-01' AND '2021-12-31') = 0
FROM sales GROUP BY customer_id HAVING age IS NOT NULL
