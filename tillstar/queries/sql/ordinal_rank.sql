SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS rank FROM rfm
