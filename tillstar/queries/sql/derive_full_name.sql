SELECT customer_id, full_name FROM dim_customers
