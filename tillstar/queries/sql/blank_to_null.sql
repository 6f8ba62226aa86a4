SELECT customer_id, email FROM dim_customers
