WITH buyers AS (
    SELECT year(transaction_date)::INT AS year, distributor_id, sum(net_revenue) AS revenue
    FROM (SELECT DISTINCT * FROM fact_transactions)
    WHERE distributor_id IS NOT NULL
    GROUP BY 1, 2
    HAVING revenue > 0
)
SELECT
    year, distributor_id,
    row_number() OVER ranking AS position,
    revenue::DOUBLE AS net_revenue,
    100 * revenue / sum(revenue) OVER (PARTITION BY year) AS share_pct,
    100 * sum(revenue) OVER ranking / sum(revenue) OVER (PARTITION BY year) AS cumulative_share_pct
FROM buyers
WINDOW ranking AS (PARTITION BY year ORDER BY revenue DESC, distributor_id)
