SELECT customer_id, age, tenure_days FROM dim_customers
