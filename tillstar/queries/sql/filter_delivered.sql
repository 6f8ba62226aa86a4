SELECT * EXCLUDE (fact_id) FROM fact_sales WHERE order_status = 'Delivered'
