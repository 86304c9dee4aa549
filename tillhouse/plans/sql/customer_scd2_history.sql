WITH
states AS (
    SELECT customer_id, changed_on AS since, customer_type, gender FROM customer_winners
    UNION ALL
    SELECT customer_id, effective_from, customer_type, gender
    FROM nds_customer c
    ANTI JOIN customer_winners w ON w.customer_id = c.customer_id AND changed_on = effective_from
),
changes AS (
    SELECT * FROM states
    QUALIFY (customer_type, gender) IS DISTINCT FROM
        lag((customer_type, gender)) OVER (PARTITION BY customer_id ORDER BY since)
),
versions AS (
    SELECT customer_id, CAST(row_number() OVER w AS INT) AS version_no, s.customer_type, s.gender,
        since AS effective_from,
        coalesce(lead(since) OVER w - 1, c.effective_to, DATE '5999-12-31') AS effective_to
    FROM changes s LEFT JOIN nds_customer c USING (customer_id)
    WINDOW w AS (PARTITION BY customer_id ORDER BY since)
)
SELECT *, effective_to = '5999-12-31' AS is_current FROM versions
