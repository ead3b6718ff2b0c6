SELECT payment_id, count(*) AS copies FROM payments GROUP BY payment_id HAVING count(*) > 1
