WITH members AS (
    SELECT
        year(transaction_date)::INT AS year, quarter(transaction_date)::INT AS quarter, region, family,
        distributor_id, sum(net_revenue) AS revenue
    FROM (SELECT DISTINCT * FROM fact_transactions)
    WHERE distributor_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    HAVING revenue > 0
)
SELECT
    year, quarter, region, family,
    count(*) AS distributors,
    sum(revenue)::DOUBLE AS net_revenue,
    sum(share * share) AS hhi,
    CASE
        WHEN round(hhi, 9) > 2500 THEN 'HIGHLY CONCENTRATED'
        WHEN round(hhi, 9) > 1500 THEN 'MODERATELY CONCENTRATED'
        ELSE 'COMPETITIVE'
    END AS concentration_level,
    first(distributor_id ORDER BY revenue DESC, distributor_id) AS top_distributor_id,
    max(share) AS top_share_pct
FROM (SELECT *, 100 * revenue / sum(revenue) OVER (PARTITION BY year, quarter, region, family) AS share FROM members)
GROUP BY 1, 2, 3, 4
