WITH quarters AS (
    SELECT distributor_id, date_trunc('quarter', transaction_date) AS opens, sum(net_revenue) AS revenue
    FROM fact_transactions
    WHERE distributor_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    q.distributor_id,
    year(q.opens)::INT AS year,
    quarter(q.opens)::INT AS quarter,
    q.revenue::DOUBLE AS net_revenue,
    p.revenue::DOUBLE AS prior_revenue,
    greatest(q.revenue - 1.10 * p.revenue, 0)::DOUBLE AS excess_revenue,
    (0.01 * greatest(q.revenue - 1.10 * p.revenue, 0))::DOUBLE AS rebate
FROM quarters q
LEFT JOIN quarters p ON p.distributor_id = q.distributor_id AND p.opens + INTERVAL 3 MONTH = q.opens
