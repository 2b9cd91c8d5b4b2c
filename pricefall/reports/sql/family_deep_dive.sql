SELECT
    year(transaction_date)::INT AS year,
    strftime(transaction_date, '%b') AS month_name,
    month(transaction_date)::INT AS month,
    count(*) AS txn_count,
    sum(total_lenses)::BIGINT AS lenses_sold,
    round((avg(net_price_per_lens))::DECIMAL(38, 10), 4)::DOUBLE AS avg_net_price,
    round((100 * avg(discount_pct))::DECIMAL(38, 10), 1)::DOUBLE AS avg_discount_pct,
    round((100 * avg(margin_pct))::DECIMAL(38, 10), 1)::DOUBLE AS avg_margin_pct,
    count(*) FILTER (rebate_amount > 0) AS rebate_redemptions,
    round(sum(rebate_amount))::DOUBLE AS total_rebate_cost,
    round(sum(net_revenue))::DOUBLE AS net_revenue
FROM fact_transactions
WHERE family = 'Kidovane'
GROUP BY 1, 2, 3
ORDER BY 1, 3
