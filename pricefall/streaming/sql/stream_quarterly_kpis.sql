SELECT
    year(transaction_date)::INT AS year,
    quarter(transaction_date)::INT AS quarter,
    distributor_tier,
    count(*) AS transactions,
    count(*) FILTER (rebate_amount > 0) AS rebated_sales,
    sum(total_lenses)::BIGINT AS total_lenses,
    sum(net_revenue)::DOUBLE AS net_revenue,
    sum(rebate_amount)::DOUBLE AS rebate_spend,
    sum(net_revenue) / nullif(sum(total_lenses), 0) AS asp,
    sum(discount_pct) / count(discount_pct) AS avg_discount,
    sum(margin_pct) / count(margin_pct) AS avg_margin
FROM (SELECT DISTINCT * FROM fact_transactions)
GROUP BY 1, 2, 3
