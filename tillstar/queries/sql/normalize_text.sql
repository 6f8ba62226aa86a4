SELECT
    customer_id,
    (SELECT titled FROM texts WHERE raw = c.first_name) AS first_name,
    (SELECT titled FROM texts WHERE raw = c.last_name) AS last_name,
    (SELECT titled FROM texts WHERE raw = c.gender) AS gender
FROM kept_customers c
