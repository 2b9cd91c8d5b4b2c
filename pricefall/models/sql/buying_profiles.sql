SELECT
    distributor_id,
    count(*) AS txn_count,
    count(*) FILTER (replacement = 'Daily') / count(*) AS daily_share,
    count(*) FILTER (lens_type = 'Sphere') / count(*) AS sphere_share,
    coalesce(avg(discount_pct), 0) AS avg_discount
FROM (SELECT DISTINCT * FROM fact_transactions WHERE distributor_id IS NOT NULL)
GROUP BY 1
