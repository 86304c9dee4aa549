SELECT * EXCLUDE (received_at, outcome) FROM typed_sales
