SELECT distributor_id, product_id, count(*) AS txn_count
FROM fact_transactions
WHERE distributor_id IS NOT NULL
GROUP BY 1, 2
