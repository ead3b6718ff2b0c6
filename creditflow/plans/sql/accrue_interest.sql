WITH r AS (
    SELECT code, coalesce(financing, financing_total) AS p, interest_rate AS r,
           CASE WHEN date_diff('day', CAST(disbursed_at - INTERVAL 5 HOUR AS DATE), due_date) < 0 THEN quoted_term
                ELSE date_diff('day', CAST(disbursed_at - INTERVAL 5 HOUR AS DATE), due_date) END AS days
    FROM requests
    WHERE status IN ('disbursed', 'finished') AND disbursed_at IS NOT NULL AND due_date IS NOT NULL
)
SELECT code, CAST(days AS INTEGER) AS days,
       CAST(round(CAST(CAST(p AS DOUBLE) * (power(1 + r, days / 30.0) - 1) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS interest,
       CAST(round(CAST(CAST(p AS DOUBLE) * (power(1 + r, floor(days / 30.0)) - 1) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS interest_whole
FROM r
