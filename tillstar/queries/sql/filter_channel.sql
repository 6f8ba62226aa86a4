SELECT * EXCLUDE (fact_id) FROM fact_sales WHERE channel = 'Website'
