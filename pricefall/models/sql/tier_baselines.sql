SELECT transaction_id, discount_pct::DOUBLE AS discount_pct, coalesce(
    avg(earlier) OVER (PARTITION BY distributor_tier), avg(earlier) OVER ()
) AS tier_baseline
FROM (SELECT DISTINCT *, if(year(transaction_date) < 2025, discount_pct, NULL) AS earlier FROM fact_transactions)
WHERE discount_pct >= 0 AND discount_pct < 1
QUALIFY earlier IS NULL
