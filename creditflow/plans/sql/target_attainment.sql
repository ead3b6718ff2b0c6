WITH t AS (
    SELECT CAST(strftime(@_cash_date{cut_text}, '%Y%m') AS INTEGER) AS period, nullif(upper(trim(executive)), '') AS executive,
           @_cash_amount{financed_text} AS financed_target,
           CASE WHEN regexp_full_match(trim(new_sellers_text), '[+-]?[0-9]+') THEN CAST(trim(new_sellers_text) AS INTEGER) END AS new_sellers_target,
           target_id
    FROM targets
),
g AS (SELECT * FROM t WHERE period IS NOT NULL AND executive IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY period, executive ORDER BY target_id DESC) = 1),
o AS (SELECT code, nullif(upper(trim(executive)), '') AS executive, currency, coalesce(financing, financing_total) AS financed,
             CAST(disbursed_at - INTERVAL 5 HOUR AS DATE) AS disbursed_on
      FROM requests WHERE status IN ('disbursed', 'finished') AND disbursed_at IS NOT NULL),
r AS (SELECT CAST(strftime(disbursed_on, '%Y%m') AS INTEGER) AS period, executive,
             sum(CASE WHEN currency = 'USD' THEN CAST(round(financed * (SELECT f.rate FROM fx_daily f WHERE f.rate > 0 AND f.day <= last_day(o.disbursed_on) ORDER BY f.day DESC LIMIT 1), 2) AS DECIMAL(18,2))
                      ELSE financed END) AS financed_pen,
             count(*) FILTER (code IN (SELECT code FROM (@flag_new_recurrent) WHERE kind = 'new')) AS new_sellers
      FROM o WHERE executive IS NOT NULL GROUP BY 1, 2)
SELECT period, executive, financed_target, coalesce(financed_pen, 0) AS financed_pen,
       CAST(coalesce(financed_pen, 0) AS DOUBLE) / nullif(CAST(financed_target AS DOUBLE), 0) AS attainment,
       new_sellers_target, coalesce(new_sellers, 0) AS new_sellers
FROM g FULL JOIN r USING (period, executive)
