WITH centred AS (
    SELECT
        family, product_id, distributor_id,
        ln(net_price_per_lens) - avg(ln(net_price_per_lens)) OVER cell AS x,
        ln(total_lenses) - avg(ln(total_lenses)) OVER cell AS y
    FROM (SELECT DISTINCT * FROM fact_transactions)
    WHERE family IS NOT NULL AND distributor_id IS NOT NULL AND total_lenses > 0 AND net_price_per_lens > 0
    WINDOW cell AS (PARTITION BY family, product_id, distributor_id)
    QUALIFY count(DISTINCT net_price_per_lens) OVER cell > 1
)
SELECT
    family,
    count(DISTINCT (product_id, distributor_id)) AS cells,
    count(*) AS observations,
    sum(x * y) / sum(x * x) AS elasticity,
    100 * (power(1.02, 1 + elasticity) - 1) AS revenue_change_pct
FROM centred
GROUP BY family
