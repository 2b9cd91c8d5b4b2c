WITH years AS (
    SELECT distributor_id, year(transaction_date)::INT AS year, sum(net_revenue) AS revenue
    FROM (SELECT DISTINCT * FROM fact_transactions)
    WHERE distributor_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    year,
    sum(earlier)::DOUBLE AS prior_revenue,
    count(*) - count(revenue) AS lost_accounts,
    coalesce(-sum(earlier) FILTER (revenue IS NULL), 0)::DOUBLE AS lost_revenue,
    coalesce(sum(revenue - earlier) FILTER (revenue < earlier), 0)::DOUBLE AS shrinkage,
    coalesce(sum(revenue - earlier) FILTER (revenue > earlier), 0)::DOUBLE AS growth,
    count(*) - count(earlier) AS won_accounts,
    coalesce(sum(revenue) FILTER (earlier IS NULL), 0)::DOUBLE AS won_revenue,
    sum(revenue)::DOUBLE AS net_revenue,
    100 * coalesce(sum(revenue) FILTER (earlier IS NOT NULL), 0) / nullif(sum(earlier), 0) AS retention_pct
FROM years
FULL JOIN (SELECT distributor_id, year + 1 AS year, revenue AS earlier FROM years) USING (distributor_id, year)
GROUP BY year
HAVING count(revenue) > 0 AND count(earlier) > 0
