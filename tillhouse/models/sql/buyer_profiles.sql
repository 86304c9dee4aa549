-- Each buyer's sales, spending and recency, from which segments are learnt.
SELECT customer_id, count(*), coalesce(sum(total), 0),
    (SELECT max(invoice_date) FROM sales) - max(invoice_date)
FROM sales GROUP BY customer_id
