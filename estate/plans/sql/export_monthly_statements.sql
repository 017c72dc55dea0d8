-- Months written by the statement export: statements per month and their summed amount.
SELECT bill_month, count(*) AS apartments, CAST(sum(amount) AS DECIMAL(19,4)) AS amount
FROM ({{monthly_statement}}) GROUP BY bill_month
