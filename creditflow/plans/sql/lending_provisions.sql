WITH p AS (@lending_panel),
g AS (
    SELECT loan_id, period, dpd, balance,
           CASE WHEN dpd <= 8 THEN 'Normal' WHEN dpd <= 30 THEN 'CPP' WHEN dpd <= 60 THEN 'Deficiente'
                WHEN dpd <= 120 THEN 'Dudoso' ELSE 'Perdida' END AS risk_class,
           CAST(CASE WHEN dpd <= 8 THEN 0.01 WHEN dpd <= 30 THEN 0.05 WHEN dpd <= 60 THEN 0.25
                     WHEN dpd <= 120 THEN 0.60 ELSE 1.00 END AS DECIMAL(5,2)) AS provision_rate,
           CASE WHEN dpd <= 0 THEN '0' WHEN dpd <= 8 THEN '1-8' WHEN dpd <= 30 THEN '9-30'
                WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90' WHEN dpd <= 120 THEN '91-120'
                WHEN dpd <= 150 THEN '121-150' WHEN dpd <= 240 THEN '151-240'
                WHEN dpd <= 360 THEN '241-360' WHEN dpd <= 1094 THEN '361-1094' ELSE '>1094' END AS dpd_band
    FROM p
)
SELECT loan_id, period, dpd, balance, risk_class, provision_rate,
       CAST(round(provision_rate * balance, 2) AS DECIMAL(18,2)) AS provision, dpd_band
FROM g
