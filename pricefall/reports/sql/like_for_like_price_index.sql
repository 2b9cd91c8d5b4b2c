WITH products AS (
    SELECT
        family, product_id, date_trunc('month', transaction_date) AS opens,
        sum(total_lenses) AS q, sum(net_revenue) / sum(total_lenses) AS p
    FROM (SELECT DISTINCT * FROM fact_transactions)
    WHERE family IS NOT NULL AND total_lenses > 0 AND net_revenue > 0
    GROUP BY 1, 2, 3
),
links AS (
    SELECT
        n.family, year(n.opens)::INT AS year, month(n.opens)::INT AS month,
        count(o.q) AS matched_products,
        sqrt(sum(o.q * n.p) / sum(o.q * o.p) * sum(n.q * n.p) FILTER (o.q > 0) / sum(n.q * o.p)) AS price_link
    FROM products n
    LEFT JOIN products o
        ON o.family = n.family AND o.product_id = n.product_id AND o.opens + INTERVAL 1 MONTH = n.opens
    GROUP BY 1, 2, 3
)
SELECT *, 100 * product(coalesce(price_link, 1)) OVER (PARTITION BY family ORDER BY year, month) AS price_index
FROM links
