SELECT *,
       CASE WHEN (coalesce(vat, 0) > 0) AND coalesce(pay_order_amount, 0) >= 0 THEN coalesce(interest_paid, 0) + coalesce(vat, 0)
            WHEN coalesce(interest_paid, 0) = 0 AND coalesce(capital_paid, 0) = 0 AND guarantee = 0 THEN coalesce(quoted_interest, 0)
            ELSE coalesce(interest_paid, 0) END AS interest,
       CAST(CASE WHEN currency = distribution_currency THEN amount
                 WHEN currency = 'USD' AND distribution_currency = 'PEN' THEN round(CAST(CAST(amount AS DOUBLE) * fx_rate AS DECIMAL(38,10)), 2)
                 WHEN currency = 'PEN' AND distribution_currency = 'USD' THEN round(CAST(CAST(amount AS DOUBLE) / fx_rate AS DECIMAL(38,10)), 2)
            END AS DECIMAL(18,2)) AS converted_amount
FROM (
    SELECT *,
           CAST(CASE WHEN coalesce(seller_amount, 0) > 0 THEN seller_amount
                     WHEN coalesce(pay_order_amount, 0) > 0 AND coalesce(vat, 0) = 0 THEN pay_order_amount
                     ELSE 0 END AS DECIMAL(18,2)) AS guarantee
    FROM (SELECT DISTINCT ON (payment_id) * FROM payments)
)
