SELECT customer_id, city, state, region FROM dim_customers
