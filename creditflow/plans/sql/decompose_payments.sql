WITH d AS (@_decomposed)
SELECT payment_id, header_id, CAST(paid_at - INTERVAL 5 HOUR AS DATE) AS paid_on, amount AS total_paid,
       converted_amount, guarantee, CAST(interest AS DECIMAL(18,2)) AS interest,
       CAST(coalesce(converted_amount, 0) - coalesce(quoted_interest, 0) - coalesce(interest_adjustment, 0) - guarantee AS DECIMAL(18,2)) AS capital,
       CASE WHEN len(distribution) = 0 THEN 'new' ELSE 'old' END AS payment_format
FROM d
