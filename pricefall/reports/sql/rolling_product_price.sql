WITH daily AS (
    SELECT product_id, transaction_date, sum(total_lenses) AS lenses, 100 * sum(net_revenue) AS cents
    FROM (SELECT DISTINCT * FROM fact_transactions)
    GROUP BY ALL
),
lookback AS (
    SELECT d.product_id, d.transaction_date, d.transaction_date - e.transaction_date AS age, e.lenses, e.cents
    FROM daily d
    JOIN daily e ON e.product_id = d.product_id AND d.transaction_date - e.transaction_date BETWEEN 0 AND 55
)
SELECT
    product_id,
    transaction_date,
    (sum(lenses) FILTER (age < 28))::BIGINT AS lenses_28d,
    sum(cents) FILTER (age < 28) / nullif(100 * lenses_28d, 0) AS asp_28d,
    sum(cents) FILTER (age >= 28) / nullif(100 * sum(lenses) FILTER (age >= 28), 0) AS prior_asp_28d,
    100 * (asp_28d - prior_asp_28d) / nullif(prior_asp_28d, 0) AS change_pct
FROM lookback
GROUP BY 1, 2
