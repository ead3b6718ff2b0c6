(CASE WHEN regexp_matches(
        CASE WHEN trim(regexp_replace(trim($X), '^S/\.?', '')) IN ('', '-') THEN NULL
             WHEN regexp_matches(trim(regexp_replace(trim($X), '^S/\.?', '')), '[.,][0-9]{1,2}$')
             THEN regexp_replace(regexp_extract(trim(regexp_replace(trim($X), '^S/\.?', '')), '^(.*)[.,]([0-9]{1,2})$', 1), '[.,]', '', 'g')
                  || '.' || regexp_extract(trim(regexp_replace(trim($X), '^S/\.?', '')), '^(.*)[.,]([0-9]{1,2})$', 2)
             ELSE regexp_replace(trim(regexp_replace(trim($X), '^S/\.?', '')), '[.,]', '', 'g') END,
        '^-?[0-9]+(\.[0-9]{1,2})?$')
      THEN TRY_CAST(
        CASE WHEN regexp_matches(trim(regexp_replace(trim($X), '^S/\.?', '')), '[.,][0-9]{1,2}$')
             THEN regexp_replace(regexp_extract(trim(regexp_replace(trim($X), '^S/\.?', '')), '^(.*)[.,]([0-9]{1,2})$', 1), '[.,]', '', 'g')
                  || '.' || regexp_extract(trim(regexp_replace(trim($X), '^S/\.?', '')), '^(.*)[.,]([0-9]{1,2})$', 2)
             ELSE regexp_replace(trim(regexp_replace(trim($X), '^S/\.?', '')), '[.,]', '', 'g') END AS DECIMAL(18,2)) END)
