WITH rivals AS (
    SELECT lens_type, replacement, sum(est_wholesale_price) / count(est_wholesale_price) AS competitor_avg
    FROM dim_competitors
    GROUP BY ALL
)
SELECT
    product_name, family, lens_type, replacement,
    sum(net_price_per_lens) / count(net_price_per_lens) AS avg_net,
    sum(margin_pct) / count(margin_pct) AS avg_margin,
    sum(total_lenses)::BIGINT AS volume,
    sum(net_revenue)::DOUBLE AS net_revenue,
    competitor_avg,
    round((100 - 100 * avg_net / nullif(competitor_avg, 0))::DECIMAL(38, 10), 1)::DOUBLE AS gap_pct,
    round(0.02 * sum(net_revenue))::DOUBLE AS est_2pct_increase
FROM fact_transactions
LEFT JOIN rivals USING (lens_type, replacement)
WHERE product_id IN (SELECT product_id FROM dim_products)
GROUP BY product_name, family, lens_type, replacement, competitor_avg
ORDER BY 1, 2, 3, 4
