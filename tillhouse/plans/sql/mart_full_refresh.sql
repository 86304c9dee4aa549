SELECT * EXCLUDE (feed_id) FROM mart_rows WHERE feed_id IS NULL
