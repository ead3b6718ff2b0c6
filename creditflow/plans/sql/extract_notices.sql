SELECT notice_id,
       CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.auction_code') END AS code,
       CAST(make_timestamp(CASE WHEN json_valid(doc) THEN TRY_CAST(json_extract_string(doc, '$.payment_date."$date"') AS BIGINT) END * 1000)
            - INTERVAL 5 HOUR AS DATE) AS notified_on
FROM notices
