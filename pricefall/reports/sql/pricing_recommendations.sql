WITH rivals AS (
    SELECT lens_type, replacement, round((avg(est_wholesale_price))::DECIMAL(38, 10), 4) AS rival
    FROM dim_competitors
    GROUP BY ALL
),
products AS (
    SELECT
        p.product_name, p.family, rival,
        count(*) AS n,
        sum(f.net_price_per_lens) AS prices,
        count(f.margin_pct) AS costed,
        sum(f.margin_pct) AS margins,
        sum(f.total_lenses) AS lenses,
        sum(f.net_revenue) AS revenue
    FROM dim_products p
    LEFT JOIN rivals USING (lens_type, replacement)
    JOIN fact_transactions f USING (product_id)
    GROUP BY ALL
)
SELECT
    product_name, family,
    round((prices / n)::DECIMAL(38, 10), 4)::DOUBLE AS current_avg_net,
    rival::DOUBLE AS avg_competitor_price,
    round((100 - 100 * prices / nullif(rival * n, 0))::DECIMAL(38, 10), 1)::DOUBLE AS gap_to_competitor_pct,
    round((100 * margins / costed)::DECIMAL(38, 10), 1)::DOUBLE AS current_margin_pct,
    lenses::BIGINT AS annual_volume,
    round(0.02 * revenue)::DOUBLE AS est_revenue_from_2pct_increase,
    CASE
        WHEN prices < 0.95 * rival * n AND margins > 0.55 * costed THEN 'INCREASE'
        WHEN prices > 1.05 * rival * n THEN 'MONITOR'
        WHEN margins < 0.45 * costed THEN 'MARGIN_PRESSURE'
        ELSE 'HOLD'
    END AS recommendation
FROM products
ORDER BY est_revenue_from_2pct_increase DESC, 1, 2, 4
