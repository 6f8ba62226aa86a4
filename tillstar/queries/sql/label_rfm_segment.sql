SELECT customer_id, rfm_segment FROM rfm
