SELECT family, period, count(*) AS txn_count, count(DISTINCT distributor_id) AS distributors
FROM (
    SELECT *, unnest([strftime(day, '%Y-%m'), year(day) || '-Q' || quarter(day), year(day)::TEXT]) AS period
    FROM (SELECT family, distributor_id, transaction_date AS day FROM fact_transactions)
)
WHERE distributor_id IS NOT NULL
GROUP BY 1, 2
