SELECT
    year(transaction_date)::INT AS year,
    quarter(transaction_date)::INT AS quarter,
    count(*) AS transactions,
    sum(total_lenses)::BIGINT AS total_lenses,
    sum(net_revenue)::DOUBLE AS net_revenue,
    sum(gross_margin)::DOUBLE AS gross_margin,
    sum(discount_pct) / count(discount_pct) AS avg_discount,
    sum(margin_pct) / count(margin_pct) AS avg_margin,
    sum(rebate_amount)::DOUBLE AS rebate_spend,
    sum(net_revenue) / nullif(sum(total_lenses), 0) AS asp,
    100 * sum(rebate_amount) / nullif(sum(net_revenue), 0) AS rebate_pct_rev
FROM fact_transactions
GROUP BY 1, 2
ORDER BY 1, 2
