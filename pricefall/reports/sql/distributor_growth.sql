WITH years AS (
    SELECT distributor_id, year(transaction_date)::INT AS year, sum(net_revenue) AS revenue
    FROM fact_transactions
    WHERE distributor_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    y.distributor_id, y.year,
    y.revenue::DOUBLE AS net_revenue,
    p.revenue::DOUBLE AS prior_revenue,
    100 * (y.revenue - p.revenue) / nullif(p.revenue, 0) AS growth_pct
FROM years y
LEFT JOIN years p ON p.distributor_id = y.distributor_id AND p.year = y.year - 1
