WITH products AS (
    SELECT year(transaction_date)::INT AS year, product_id, sum(net_revenue) AS revenue, sum(total_lenses) AS lenses
    FROM fact_transactions
    GROUP BY 1, 2
)
SELECT
    year, product_id, increase_pct,
    revenue::DOUBLE AS net_revenue,
    lenses::BIGINT AS volume,
    (revenue * increase_pct * 0.01)::DOUBLE AS extra_revenue,
    revenue * (1 + increase_pct * 0.01) / nullif(lenses, 0) AS new_asp
FROM (SELECT *, unnest([2, 3, 5]) AS increase_pct FROM products)
