WITH t AS (SELECT deal_id, rate_text, trim(replace(replace(trim(rate_text), '%', ''), ',', '.')) AS s FROM deals),
x AS (SELECT *, CASE WHEN regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(s AS DOUBLE) END AS v FROM t)
SELECT deal_id, rate_text, CASE WHEN v > 0.6 THEN v / 100.0 ELSE v END AS rate FROM x
