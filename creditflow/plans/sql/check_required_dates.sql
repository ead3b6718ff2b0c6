SELECT code, concat_ws(',', CASE WHEN disbursed_at IS NULL THEN 'disbursed_at' END,
                             CASE WHEN due_date IS NULL THEN 'due_date' END) AS missing
FROM requests
WHERE status IN ('disbursed', 'finished') AND (disbursed_at IS NULL OR due_date IS NULL)
