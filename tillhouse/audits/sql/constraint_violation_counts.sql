WITH
rules AS (
    SELECT 'invoice_feed' AS table_name, 'not_null' AS rule,
        unnest(['invoice_id', 'customer_id', 'product_id', 'quantity']) AS column_name
    UNION ALL SELECT 'invoice_feed', 'check', unnest(['invoice_id', 'payment', 'rating'])
    UNION ALL SELECT 'customer_updates', 'not_null',
        unnest(['customer_type', 'gender', 'changed_on'])
    UNION ALL SELECT 'customer_updates', 'check', unnest(['customer_type', 'gender'])
    UNION ALL SELECT 'product_updates', 'not_null',
        unnest(['unit_price', 'gross_margin_percentage', 'changed_on'])
),
deliveries AS (
    SELECT 'invoice_feed' AS table_name, feed_id AS id, CAST(COLUMNS(*) AS VARCHAR)
    FROM invoice_feed
    UNION BY NAME
    SELECT 'customer_updates' AS table_name, update_id AS id, CAST(COLUMNS(*) AS VARCHAR)
    FROM customer_updates
    UNION BY NAME
    SELECT 'product_updates' AS table_name, update_id AS id, CAST(COLUMNS(*) AS VARCHAR)
    FROM product_updates
),
cells AS (
    UNPIVOT deliveries ON COLUMNS(* EXCLUDE (table_name, id)) INTO NAME column_name VALUE value
),
outcomes AS (
    SELECT table_name, column_name, rule, id, CASE
        WHEN rule = 'not_null' THEN value IS NULL
        WHEN column_name = 'invoice_id' THEN NOT regexp_full_match(value, '\d{3}-\d{2}-\d{4}')
        WHEN column_name = 'payment' THEN value NOT IN ('Cash', 'Credit card', 'Ewallet')
        WHEN column_name = 'rating' THEN TRY_CAST(value AS DOUBLE) > 10
        WHEN column_name = 'customer_type' THEN value NOT IN ('Member', 'Normal')
        ELSE value NOT IN ('Male', 'Female')
    END AS failed
    FROM rules
    LEFT JOIN (SELECT table_name, id FROM deliveries) USING (table_name)
    LEFT JOIN cells USING (table_name, id, column_name)
)
SELECT table_name, column_name, rule, count(id) AS rows_checked,
    count(id) FILTER (failed) AS rows_failed, min(id) FILTER (failed) AS first_failed_id
FROM outcomes
GROUP BY ALL
