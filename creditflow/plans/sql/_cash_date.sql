coalesce(
    CASE WHEN regexp_matches(regexp_replace(trim($X), '[ T]+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$', ''), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
         THEN TRY_CAST(try_strptime(regexp_replace(trim($X), '[ T]+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$', ''), '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(trim($X), '[ T]+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$', ''), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         THEN TRY_CAST(try_strptime(regexp_replace(trim($X), '[ T]+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$', ''), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_matches(regexp_replace(trim($X), '[ T]+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$', ''), '^[0-9]{8}$')
         THEN TRY_CAST(try_strptime(regexp_replace(trim($X), '[ T]+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$', ''), '%Y%m%d') AS DATE) END)
