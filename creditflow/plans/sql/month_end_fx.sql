SELECT CAST(year(day) * 100 + month(day) AS INTEGER) AS period, CAST(last_day(day) AS DATE) AS cut, rate
FROM (SELECT *, row_number() OVER (PARTITION BY date_trunc('month', day) ORDER BY day DESC) AS rn
      FROM fx_daily WHERE rate > 0)
WHERE rn = 1
