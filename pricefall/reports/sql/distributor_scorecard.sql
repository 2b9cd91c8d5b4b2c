WITH portfolio AS (
    SELECT nullif(sum(net_revenue), 0) AS revenue, revenue / nullif(sum(total_lenses), 0) AS price
    FROM fact_transactions
)
SELECT
    distributor_name, distributor_tier,
    sum(net_revenue)::DOUBLE AS net_revenue,
    sum(total_lenses)::BIGINT AS volume,
    sum(discount_pct) / count(discount_pct) AS avg_discount,
    sum(margin_pct) / count(margin_pct) AS avg_margin,
    count(*) AS txn_count,
    100 * sum(net_revenue) / (SELECT revenue FROM portfolio) AS revenue_share,
    sum(net_revenue) / nullif(sum(total_lenses), 0) AS asp,
    round((100 * asp / (SELECT price FROM portfolio))::DECIMAL(38, 10), 0)::DOUBLE AS price_index
FROM fact_transactions
GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2
