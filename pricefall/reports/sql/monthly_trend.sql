SELECT
    year(transaction_date)::INT AS year,
    month(transaction_date)::INT AS month,
    sum(net_revenue)::DOUBLE AS net_revenue,
    sum(total_lenses)::BIGINT AS volume,
    sum(discount_pct) / count(discount_pct) AS avg_discount,
    sum(margin_pct) / count(margin_pct) AS avg_margin,
    sum(rebate_amount)::DOUBLE AS rebate_spend,
    sum(net_revenue) / nullif(sum(total_lenses), 0) AS asp
FROM fact_transactions
GROUP BY 1, 2
ORDER BY 1, 2
