WITH
names AS (
    SELECT unnest(['invoice_id', 'branch_name', 'branch_city', 'customer_type', 'gender',
        'product_line', 'unit_price', 'quantity', 'invoice_date', 'invoice_time', 'payment',
        'gross_margin_percentage', 'rating']) AS column_name
),
cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, value) AS frequency
    FROM (
        UNPIVOT raw_invoices ON COLUMNS(* EXCLUDE (row_id, received_at))
        INTO NAME column_name VALUE value
    )
    WHERE value <> ''
)
SELECT column_name, (SELECT count(*) FROM raw_invoices) - count(value) AS missing,
    count(value) AS present, count(DISTINCT value) AS distinct_values,
    CAST(max(length(value)) AS INT) AS max_length,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded,
    count(*) FILTER (regexp_full_match(value, '-?\d+')) AS integer_like,
    count(*) FILTER (regexp_full_match(value, '-?\d+\.\d+')) AS decimal_like,
    first(value ORDER BY frequency DESC, value) AS top_value,
    coalesce(max(frequency), 0) AS top_count
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
