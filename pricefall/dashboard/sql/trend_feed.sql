SELECT
    year(transaction_date)::INT AS year,
    'quarterly' AS section,
    quarter(transaction_date)::INT AS period,
    'Q' || quarter(transaction_date) AS label,
    trunc(sum(net_revenue))::BIGINT AS revenue,
    trunc(sum(rebate_amount))::BIGINT AS rebate,
    round((sum(net_revenue) / nullif(sum(total_lenses), 0))::DECIMAL(38, 10), 4)::DOUBLE AS asp
FROM fact_transactions
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT
    year(transaction_date)::INT, 'monthly', month(transaction_date)::INT, strftime(transaction_date, '%b'), NULL, NULL,
    round((sum(net_revenue) / nullif(sum(total_lenses), 0))::DECIMAL(38, 10), 4)::DOUBLE
FROM fact_transactions
GROUP BY 1, 2, 3, 4
