-- Views that the statements in the packages' sql folders share.
WITH
calendar AS (
    SELECT CAST(strftime(date, '%Y%m%d') AS INT) AS id, date,
        strftime(date, '%Y-%m-%d') AS ansi_date, CAST(isodow(date) AS INT) AS day,
        CAST(week(date) AS INT) AS week_number, CAST(month(date) AS INT) AS month,
        CAST(isoyear(date) AS INT) AS year, CAST(isodow(date) < 6 AS INT) AS week_day,
        CAST(date IN (SELECT holiday_date FROM holidays) AS INT) AS holiday
    FROM (SELECT DATE '2010-01-01' + CAST(range AS INT) AS date FROM range(7306))
),
load_mark AS (SELECT max(end_date_nds) AS mark FROM load_log WHERE status = 'ok'),
products AS (SELECT * FROM nds_product LEFT JOIN nds_product_line USING (product_line_id)),
customers AS (
    SELECT *, if(ltv < 50, 'new', if(ltv > 50 AND ltv <= 100, 'constant', 'gold'))
        AS customer_category
    FROM (
        SELECT *, (
            SELECT CAST(sum(quantity) AS BIGINT) FROM nds_invoice i
            WHERE i.customer_id = c.customer_id
        ) AS ltv
        FROM nds_customer c
    )
),
feed AS (SELECT DISTINCT * FROM invoice_feed),

-- Stored invoices (without a feed_id) and feed rows, with their measures and attributes.
described AS (
    SELECT i.*, CAST(strftime(invoice_date, '%Y%m%d') AS INT) AS date_id,
        CAST(date_trunc('month', invoice_date) AS DATE) AS sale_month,
        invoice_date BETWEEN '2010-01-01' AND '2030-01-01' AS in_calendar,
        if(regexp_full_match(invoice_time, '([01]\d|2[0-3])(:[0-5]\d){2}'),
            TRY_CAST(invoice_time[1:2] AS INT), NULL) AS hour,
        branch_name, branch_city, customer_type, gender AS customer_gender, customer_category,
        product_line_id, product_line_name, unit_price, gross_margin_percentage,
        CAST(CAST(quantity AS DECIMAL(20, 0)) * unit_price AS DECIMAL(18, 2)) AS cogs,
        CAST(CAST(cogs AS DECIMAL(20, 2)) * 0.05 AS DECIMAL(18, 4)) AS tax,
        CAST(cogs + tax AS DECIMAL(18, 4)) AS total,
        CAST(CAST(total AS DECIMAL(20, 4)) * gross_margin_percentage * 0.01 AS DECIMAL(18, 6))
            AS gross_income
    FROM (SELECT * FROM nds_invoice UNION ALL BY NAME SELECT * FROM feed) i
    LEFT JOIN nds_branch USING (branch_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN products USING (product_id)
),
stored AS (SELECT * FROM described WHERE feed_id IS NULL),
sales AS (SELECT * FROM stored WHERE in_calendar),
current_feed AS (
    SELECT * FROM described WHERE feed_id IS NOT NULL AND invoice_id IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY invoice_id)
),
fact_rows AS (
    SELECT feed_id, invoice_id, branch_id, customer_id, product_id, date_id, quantity, tax, total,
        invoice_time AS time, payment, unit_price, gross_margin_percentage, cogs, gross_income,
        rating
    FROM described
),
mart_rows AS (
    SELECT feed_id, invoice_id, branch_name, branch_city, customer_type, customer_gender,
        customer_category, product_line_name, calendar.* EXCLUDE (id, ansi_date), quantity, tax,
        total, invoice_time AS time, payment, unit_price, gross_margin_percentage, cogs,
        gross_income, rating
    FROM described JOIN calendar ON date = invoice_date
),
checked_feed AS (
    SELECT *, concat_ws(',',
        if(regexp_full_match(invoice_id, '\d{3}-\d{2}-\d{4}'), NULL, 'id'),
        if(branch_id IS NULL OR branch_id IN (SELECT branch_id FROM nds_branch), NULL, 'branch'),
        if(customer_id IN (SELECT customer_id FROM nds_customer), NULL, 'customer'),
        if(product_id IN (SELECT product_id FROM nds_product), NULL, 'product'),
        if(quantity IS NULL, 'quantity', NULL),
        if(payment NOT IN ('Cash', 'Credit card', 'Ewallet'), 'payment', NULL),
        if(rating > 10, 'rating', NULL)) AS reasons
    FROM feed
),

-- The updates that count, and among them each day's winner.
price_updates AS (
    SELECT DISTINCT u.* FROM product_updates u JOIN nds_product p USING (product_id)
    WHERE u.unit_price IS NOT NULL AND u.gross_margin_percentage IS NOT NULL
        AND changed_on BETWEEN effective_from AND effective_to
),
price_winners AS (
    SELECT * FROM price_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id, changed_on)
),
customer_winners AS (
    SELECT DISTINCT u.* FROM customer_updates u LEFT JOIN nds_customer c USING (customer_id)
    WHERE u.customer_id IS NOT NULL AND changed_on IS NOT NULL
        AND u.customer_type IN ('Member', 'Normal') AND u.gender IN ('Male', 'Female')
        AND (c.customer_id IS NULL OR changed_on BETWEEN effective_from AND effective_to)
    QUALIFY update_id = max(update_id) OVER (PARTITION BY u.customer_id, changed_on)
),

-- CSV lines cut into fields, and the text of all exported sales read as values.
csv_fields AS (
    SELECT file_name, line_no, line_text,
        if(regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*'), [
            if(f LIKE '"%', replace(f[2:-3], '""', '"'), f[1:length(f) - 1])
            FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
        ], NULL) AS fields
    FROM export_lines
),
csv_sales AS (
    SELECT file_name, line_no, v IS NULL AS malformed, v[1] AS invoice_id, v[2] AS branch_name,
        v[3] AS branch_city, v[4] AS customer_type, v[5] AS gender, v[6] AS product_line,
        v[7] AS unit_price, v[8] AS quantity, v[9] AS invoice_date, v[10] AS invoice_time,
        v[11] AS payment, v[12] AS gross_margin_percentage, v[13] AS rating
    FROM (
        SELECT d.file_name, d.line_no, if(len(d.fields) = len(h.fields), [
            d.fields[list_position([lower(trim(f, ' ')) FOR f IN h.fields], wanted)]
            FOR wanted IN ['invoice id', 'branch', 'city', 'customer type', 'gender',
                'product line', 'unit price', 'quantity', 'date', 'time', 'payment',
                'gross margin percentage', 'rating']
        ], NULL) AS v
        FROM csv_fields d LEFT JOIN csv_fields h ON h.file_name = d.file_name AND h.line_no = 1
        WHERE d.line_no > 1 AND d.line_text <> ''
    )
),
read_values AS (
    SELECT *,
        TRY_CAST(regexp_extract(unit_price, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2))
            AS price_value,
        TRY_CAST(regexp_extract(quantity, '^ *(-?\d+) *$', 1) AS INT) AS quantity_value,
        if(regexp_full_match(invoice_date, ' *\d\d?/\d\d?/\d{4} *')
            AND invoice_date NOT LIKE '%/0000%',
            CAST(try_strptime(trim(invoice_date), '%m/%d/%Y') AS DATE), NULL) AS date_value,
        if(regexp_full_match(invoice_time, ' *([01]?\d|2[0-3])(:[0-5]\d){1,2} *'),
            CAST(TRY_CAST(trim(invoice_time) AS TIME) AS VARCHAR), NULL) AS time_value,
        TRY_CAST(regexp_extract(gross_margin_percentage, '^ *(-?\d+(\.\d+)?) *$', 1)
            AS DECIMAL(12, 9))
            AS margin_value,
        TRY_CAST(regexp_extract(rating, '^ *(-?\d+(\.\d+)?) *$', 1) AS DECIMAL(3, 1))
            AS rating_value
    FROM (SELECT * FROM raw_invoices UNION ALL BY NAME SELECT * FROM csv_sales)
),
typed_text AS (
    SELECT row_id, file_name, line_no, malformed, received_at,
        nullif(invoice_id, '') AS invoice_id, nullif(branch_name, '') AS branch_name,
        nullif(branch_city, '') AS branch_city, nullif(customer_type, '') AS customer_type,
        nullif(gender, '') AS gender, nullif(product_line, '') AS product_line,
        price_value AS unit_price, quantity_value AS quantity, date_value AS invoice_date,
        time_value AS invoice_time, nullif(payment, '') AS payment,
        margin_value AS gross_margin_percentage, rating_value AS rating,
        concat_ws(',',
            if(t.unit_price <> '' AND price_value IS NULL, 'unit_price', NULL),
            if(t.quantity <> '' AND quantity_value IS NULL, 'quantity', NULL),
            if(t.invoice_date <> '' AND date_value IS NULL, 'invoice_date', NULL),
            if(t.invoice_time <> '' AND time_value IS NULL, 'invoice_time', NULL),
            if(t.gross_margin_percentage <> '' AND margin_value IS NULL,
                'gross_margin_percentage', NULL),
            if(t.rating <> '' AND rating_value IS NULL, 'rating', NULL)) AS unreadable
    FROM read_values t
),
typed_sales AS (
    SELECT * EXCLUDE (file_name, line_no, malformed),
        CASE
            WHEN unreadable <> '' THEN 'unreadable'
            WHEN invoice_id IS NULL
                OR NOT regexp_full_match(invoice_id, '\d{3}-\d{2}-\d{4}') THEN 'bad_id'
            WHEN (branch_name || branch_city || customer_type || gender || product_line
                || unit_price || quantity || gross_margin_percentage) IS NULL THEN 'incomplete'
            WHEN customer_type NOT IN ('Member', 'Normal') OR gender NOT IN ('Male', 'Female')
                OR payment NOT IN ('Cash', 'Credit card', 'Ewallet') OR rating > 10 THEN 'bad_value'
            ELSE 'clean'
        END AS outcome
    FROM typed_text WHERE row_id IS NOT NULL
)
