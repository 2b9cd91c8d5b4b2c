WITH products AS (
    SELECT family, product_id, year(transaction_date)::INT AS year, sum(total_lenses) AS q, sum(net_revenue) AS r
    FROM (SELECT DISTINCT * FROM fact_transactions)
    WHERE family IS NOT NULL
    GROUP BY 1, 2, 3
),
paired AS (
    SELECT *, coalesce(q0 > 0 AND q1 > 0, false) AS common
    FROM (SELECT family, product_id, year, q AS q1, r AS r1 FROM products)
    FULL JOIN (SELECT family, product_id, year + 1 AS year, q AS q0, r AS r0 FROM products)
        USING (family, product_id, year)
)
SELECT
    family, year,
    sum(r0)::DOUBLE AS prior_revenue,
    sum(r1)::DOUBLE AS net_revenue,
    coalesce(sum((r1 / q1 - r0 / q0) * q1) FILTER (common), 0) AS price_effect,
    coalesce(sum(r0) FILTER (common) * (sum(q1) FILTER (common) / sum(q0) FILTER (common) - 1), 0) AS volume_effect,
    coalesce(sum(r0 / q0 * q1 - r0) FILTER (common), 0) - volume_effect AS mix_effect,
    coalesce(sum(coalesce(r1, 0) - coalesce(r0, 0)) FILTER (NOT common), 0)::DOUBLE AS range_effect
FROM paired
GROUP BY family, year
HAVING count(r0) > 0 AND count(r1) > 0
