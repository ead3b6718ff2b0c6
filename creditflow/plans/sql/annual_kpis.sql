WITH r AS (@_disbursed)
SELECT CAST(year(local_disbursed_on) AS INTEGER) AS year, count(DISTINCT debtor_tax_id) AS debtors,
       count(DISTINCT seller_tax_id) AS sellers, count(*) AS operations,
       avg(date_diff('day', local_disbursed_on, due_date)) AS mean_term,
       CAST(sum(invoice_count) AS BIGINT) AS invoices, avg(interest_rate) AS mean_rate
FROM r GROUP BY year(local_disbursed_on)
