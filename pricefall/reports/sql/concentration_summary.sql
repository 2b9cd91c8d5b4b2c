WITH buyers AS (
    SELECT sum(net_revenue) AS revenue FROM fact_transactions GROUP BY distributor_name, distributor_tier
),
market AS (
    SELECT sum(share * share)::DECIMAL(38, 10) AS points, max(share) AS largest
    FROM (SELECT 100 * revenue / nullif(sum(revenue) OVER (), 0) AS share FROM buyers)
)
SELECT
    points::DOUBLE AS hhi,
    if(points > 2500, 'HIGHLY CONCENTRATED', if(points > 1500, 'MODERATELY CONCENTRATED', 'COMPETITIVE'))
        AS concentration_level,
    largest AS top_share_pct
FROM market
