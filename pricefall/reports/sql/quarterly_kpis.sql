SELECT
    year(transaction_date)::INT AS year,
    quarter(transaction_date)::INT AS quarter,
    count(DISTINCT transaction_id) AS total_transactions,
    sum(total_lenses)::BIGINT AS total_lenses_sold,
    round(sum(net_revenue))::DOUBLE AS total_net_revenue,
    round(sum(gross_revenue))::DOUBLE AS total_gross_revenue,
    round((sum(net_revenue) / nullif(sum(total_lenses), 0))::DECIMAL(38, 10), 4)::DOUBLE AS avg_net_price_per_lens,
    round((100 * avg(discount_pct))::DECIMAL(38, 10), 1)::DOUBLE AS avg_discount_pct,
    round(sum(gross_margin))::DOUBLE AS total_gross_margin,
    round((100 * avg(margin_pct))::DECIMAL(38, 10), 1)::DOUBLE AS avg_margin_pct,
    round(sum(rebate_amount))::DOUBLE AS total_rebate_payout,
    round((100 * avg((rebate_amount > 0)::INT))::DECIMAL(38, 10), 1)::DOUBLE AS rebate_redemption_pct
FROM fact_transactions
GROUP BY 1, 2
ORDER BY 1, 2
