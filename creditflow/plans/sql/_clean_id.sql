CASE WHEN regexp_replace(regexp_replace(trim($X), '\.com$', ''), '\.0$', '') IN ('None', 'nan', '') THEN NULL
     WHEN regexp_matches(regexp_replace(regexp_replace(trim($X), '\.com$', ''), '\.0$', ''), '^[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$')
     THEN CAST(CAST(CAST(regexp_replace(regexp_replace(trim($X), '\.com$', ''), '\.0$', '') AS DOUBLE) AS DECIMAL(38,0)) AS VARCHAR)
     ELSE regexp_replace(regexp_replace(trim($X), '\.com$', ''), '\.0$', '') END
