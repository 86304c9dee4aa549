SELECT * EXCLUDE (feed_id)
FROM fact_rows
WHERE feed_id IS NULL
    AND date_id > (SELECT coalesce(CAST(strftime(mark, '%Y%m%d') AS INT), 0) FROM load_mark)
