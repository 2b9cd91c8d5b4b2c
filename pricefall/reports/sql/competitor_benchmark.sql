WITH segments AS (
    SELECT lens_type, replacement, sum(net_revenue) AS revenue, sum(net_price_per_lens) / count(*) AS avg_net
    FROM fact_transactions
    GROUP BY ALL
)
SELECT
    lens_type, replacement,
    revenue::DOUBLE AS net_revenue,
    100 * revenue / (SELECT nullif(sum(revenue), 0) FROM segments) AS revenue_share_pct,
    avg_net,
    count(est_wholesale_price) AS competitor_count,
    sum(est_wholesale_price) / competitor_count AS competitor_avg,
    round((100 - 100 * avg_net / nullif(competitor_avg, 0))::DECIMAL(38, 10), 1)::DOUBLE AS gap_pct
FROM segments
LEFT JOIN dim_competitors USING (lens_type, replacement)
GROUP BY lens_type, replacement, revenue, avg_net
