WITH segments AS (
    SELECT
        p.family, p.lens_type, p.replacement,
        count(*) AS n,
        sum(f.total_lenses) AS lenses,
        sum(f.net_revenue) AS revenue,
        avg(f.list_price_per_lens) AS list_price,
        sum(f.net_price_per_lens) AS prices,
        avg(f.discount_pct) AS discount,
        avg(f.margin_pct) AS margin
    FROM dim_products p
    JOIN fact_transactions f USING (product_id)
    GROUP BY ALL
),
rivals AS (
    SELECT lens_type, replacement, round((avg(est_wholesale_price))::DECIMAL(38, 10), 4) AS rival
    FROM dim_competitors
    GROUP BY ALL
)
SELECT
    family, lens_type, replacement,
    n AS txn_count,
    lenses::BIGINT AS total_lenses,
    round(revenue)::DOUBLE AS net_revenue,
    round((list_price)::DECIMAL(38, 10), 4)::DOUBLE AS avg_list_price,
    round((prices / n)::DECIMAL(38, 10), 4)::DOUBLE AS avg_net_price,
    round((100 * discount)::DECIMAL(38, 10), 1)::DOUBLE AS avg_discount_pct,
    round((100 * margin)::DECIMAL(38, 10), 1)::DOUBLE AS avg_margin_pct,
    rival::DOUBLE AS avg_competitor_price,
    CASE
        WHEN prices < 0.97 * rival * n THEN 'Below Market'
        WHEN prices > 1.03 * rival * n THEN 'Above Market'
        ELSE 'At Market'
    END AS price_position
FROM segments
LEFT JOIN rivals USING (lens_type, replacement)
ORDER BY net_revenue DESC, 1, 2, 3
