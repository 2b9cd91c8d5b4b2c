WITH buyers AS (
    SELECT year(transaction_date)::INT AS year, distributor_name, distributor_tier, sum(net_revenue) AS revenue
    FROM fact_transactions
    GROUP BY 1, 2, 3
),
years AS (
    SELECT
        year,
        first(distributor_name ORDER BY revenue DESC, distributor_name) AS leader,
        first(share ORDER BY revenue DESC) AS top_share,
        sum(share * share)::DECIMAL(38, 10) AS points
    FROM (SELECT *, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY year), 0) AS share FROM buyers)
    GROUP BY 1
)
SELECT
    year,
    leader AS top_distributor,
    round((top_share)::DECIMAL(38, 10), 1)::DOUBLE AS top_share_pct,
    round(points)::DOUBLE AS hhi,
    if(points > 2500, 'HIGHLY CONCENTRATED', if(points > 1500, 'MODERATELY CONCENTRATED', 'COMPETITIVE'))
        AS concentration_level,
    (SELECT count(*) FROM dim_contracts WHERE end_date - make_date(year, 12, 31) BETWEEN 0 AND 120) AS pending_renewals
FROM years
