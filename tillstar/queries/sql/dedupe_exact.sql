SELECT * EXCLUDE (row_no, loaded_at), min(row_no) AS row_no, count(*) AS copies
FROM customers_raw
GROUP BY ALL
