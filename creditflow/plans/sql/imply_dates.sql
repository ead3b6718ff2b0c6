WITH r AS (
    SELECT code, CAST(disbursed_at - INTERVAL 5 HOUR AS DATE) AS start_on,
           CAST(round_even(30 * ln(1 + CAST(financing_cost AS DOUBLE) / CAST(financing_total AS DOUBLE)) / ln(1 + interest_rate), 0) AS INTEGER) AS days
    FROM requests
    WHERE status IN ('disbursed', 'finished') AND disbursed_at IS NOT NULL
      AND financing_total > 0 AND interest_rate > 0
)
SELECT code, days, CAST(start_on + days AS DATE) AS implied_on FROM r
