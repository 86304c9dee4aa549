SELECT * EXCLUDE (feed_id) FROM fact_rows WHERE feed_id IS NULL
