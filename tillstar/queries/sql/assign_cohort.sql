SELECT order_item_id, customer_id, cohort_month, order_month, month_index FROM cohort_lines
