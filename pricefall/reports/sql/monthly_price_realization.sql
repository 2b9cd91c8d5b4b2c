SELECT
    year(transaction_date)::INT AS year,
    month(transaction_date)::INT AS month,
    strftime(transaction_date, '%b') AS month_name,
    round((sum(net_revenue) / nullif(sum(total_lenses), 0))::DECIMAL(38, 10), 4)::DOUBLE AS avg_net_price,
    round((sum(gross_revenue) / nullif(sum(total_lenses), 0))::DECIMAL(38, 10), 4)::DOUBLE AS avg_list_price,
    round((100 * (1 - sum(net_revenue) / nullif(sum(gross_revenue), 0)))::DECIMAL(38, 10), 1)::DOUBLE
        AS realized_discount_pct,
    sum(total_lenses)::BIGINT AS volume,
    round(sum(net_revenue))::DOUBLE AS net_revenue
FROM fact_transactions
GROUP BY 1, 2, 3
ORDER BY 1, 2
