SELECT sale_month AS month, count(*) AS nds_rows, count(*) AS fact_rows,
    count(*) FILTER (in_calendar) AS mart_rows, sum(total) AS fact_total,
    sum(total) FILTER (in_calendar) AS mart_total,
    CASE WHEN sale_month IS NULL THEN 'undated'
        WHEN mart_rows < fact_rows THEN 'outside_calendar' END AS gap_reason
FROM stored
GROUP BY sale_month
