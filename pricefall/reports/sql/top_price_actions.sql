WITH rivals AS (
    SELECT lens_type, replacement, sum(est_wholesale_price) AS rival_prices, count(est_wholesale_price) AS rivals
    FROM dim_competitors
    GROUP BY ALL
),
products AS (
    SELECT
        product_name, family, lens_type, replacement, rival_prices, rivals,
        count(*) AS n,
        sum(net_price_per_lens) AS prices,
        count(margin_pct) AS costed,
        sum(margin_pct) AS margins,
        round(0.02 * sum(net_revenue)) AS gain,
        round((100 - 100 * prices * rivals / nullif(rival_prices * n, 0))::DECIMAL(38, 10), 1) AS gap
    FROM fact_transactions
    LEFT JOIN rivals USING (lens_type, replacement)
    WHERE product_id IN (SELECT product_id FROM dim_products)
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT
    (row_number() OVER (ORDER BY gain DESC, product_name, family, lens_type, replacement))::INT AS position,
    product_name, family, lens_type, replacement,
    prices / n AS avg_net,
    margins / costed AS avg_margin,
    rival_prices / rivals AS competitor_avg,
    gain::DOUBLE AS est_2pct_increase,
    coalesce(printf('%+.1f%%', gap::DOUBLE), 'N/A') AS gap_label,
    CASE
        WHEN prices * rivals < 0.95 * rival_prices * n AND margins > 0.55 * costed THEN 'INCREASE'
        WHEN prices * rivals > 1.05 * rival_prices * n THEN 'MONITOR'
        WHEN margins < 0.45 * costed THEN 'MARGIN_PRESSURE'
        ELSE 'HOLD'
    END AS action
FROM products
QUALIFY position <= 10
ORDER BY position
