WITH names AS (
    SELECT sum(net_revenue) AS revenue FROM fact_transactions GROUP BY distributor_name
),
market AS (
    SELECT sum(share * share) AS points, max(share) AS largest
    FROM (SELECT round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 10), 2) AS share FROM names)
)
SELECT
    round(points)::DOUBLE AS hhi_index,
    if(points > 2500, 'HIGHLY CONCENTRATED', if(points > 1500, 'MODERATELY CONCENTRATED', 'COMPETITIVE'))
        AS concentration_level,
    largest::DOUBLE AS largest_share_pct
FROM market
