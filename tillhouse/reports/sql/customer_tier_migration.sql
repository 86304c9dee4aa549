WITH
months AS (
    SELECT customer_id, sale_month AS month, sum(quantity) AS units,
        sum(sum(quantity)) OVER (PARTITION BY customer_id ORDER BY sale_month) AS ltv
    FROM sales GROUP BY 1, 2
),
moves AS (
    SELECT *, coalesce(lag(to_tier) OVER (PARTITION BY customer_id ORDER BY month), 'none')
        AS from_tier
    FROM (
        SELECT *, if(ltv < 50, 'new', if(ltv > 50 AND ltv <= 100, 'constant', 'gold')) AS to_tier
        FROM months
    )
)
SELECT month, from_tier, to_tier, count(*) AS customers, CAST(sum(units) AS BIGINT) AS units
FROM moves
GROUP BY ALL
