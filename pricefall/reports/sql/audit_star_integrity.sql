SELECT
    'repeated_transaction' AS check_name,
    count(*) AS rows_checked,
    count(*) - count(DISTINCT transaction_id) AS rows_failed
FROM fact_transactions
UNION ALL
SELECT 'unknown_product', count(*), count(*) - count(p.product_id)
FROM fact_transactions f LEFT JOIN dim_products p ON p.product_id = f.product_id
UNION ALL
SELECT 'unknown_distributor', count(*), count(*) - count(d.distributor_id)
FROM fact_transactions f LEFT JOIN dim_distributors d ON d.distributor_id = f.distributor_id
UNION ALL
SELECT 'unknown_promotion', count(*), count(rebate_promo_id) - count(promo_id)
FROM fact_transactions LEFT JOIN dim_promotions ON promo_id = rebate_promo_id
UNION ALL
SELECT 'orphan_contract', count(*), count(*) - count(d.distributor_id)
FROM dim_contracts c LEFT JOIN dim_distributors d ON d.distributor_id = c.distributor_id
UNION ALL
SELECT 'overlapping_contract', (SELECT count(*) FROM dim_contracts), count(DISTINCT a.contract_id)
FROM dim_contracts a
JOIN dim_contracts b ON a.distributor_id = b.distributor_id AND a.contract_id != b.contract_id
WHERE greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
UNION ALL
SELECT 'reversed_promotion', count(*), count(*) FILTER (end_date < start_date) FROM dim_promotions
UNION ALL
SELECT 'unknown_family', (SELECT count(*) FROM dim_promotions), count(DISTINCT promo_id)
FROM (SELECT promo_id, unnest(eligible_families) AS family FROM dim_promotions)
ANTI JOIN dim_products USING (family)
WHERE family IS NOT NULL
