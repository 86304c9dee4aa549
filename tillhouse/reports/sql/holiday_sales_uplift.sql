WITH
days AS (
    SELECT date, if(holiday = 1, 'holiday', if(week_day = 1, 'workday', 'weekend')) AS day_kind
    FROM calendar
    WHERE date BETWEEN (SELECT min(invoice_date) FROM sales)
        AND (SELECT max(invoice_date) FROM sales)
),
kinds AS (
    SELECT l.product_line_name, day_kind, count(DISTINCT date) AS days,
        count(invoice_id) AS invoices,
        coalesce(sum(total), 0) AS total,
        CAST(coalesce(sum(total), 0) AS DOUBLE) / count(DISTINCT date) AS total_per_day
    FROM (SELECT DISTINCT product_line_name FROM sales) l
    JOIN days ON true
    LEFT JOIN sales s ON invoice_date = date
        AND s.product_line_name IS NOT DISTINCT FROM l.product_line_name
    GROUP BY 1, 2
)
SELECT k.*, k.total_per_day / nullif(w.total_per_day, 0) AS uplift
FROM kinds k
LEFT JOIN kinds w ON w.day_kind = 'workday'
    AND w.product_line_name IS NOT DISTINCT FROM k.product_line_name
