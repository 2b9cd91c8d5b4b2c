WITH rivals AS (
    SELECT lens_type, replacement, sum(est_wholesale_price) AS rival_prices, count(est_wholesale_price) AS rivals
    FROM dim_competitors
    GROUP BY ALL
)
SELECT
    family, lens_type, replacement,
    sum(net_revenue)::DOUBLE AS net_revenue,
    sum(total_lenses)::BIGINT AS volume,
    sum(list_price_per_lens) / count(list_price_per_lens) AS avg_list,
    sum(net_price_per_lens) / count(net_price_per_lens) AS avg_net,
    sum(discount_pct) / count(discount_pct) AS avg_discount,
    sum(margin_pct) / count(margin_pct) AS avg_margin,
    rival_prices / rivals AS competitor_avg,
    CASE
        WHEN sum(net_price_per_lens) * rivals < 0.97 * rival_prices * count(*) THEN 'Below Market'
        WHEN sum(net_price_per_lens) * rivals > 1.03 * rival_prices * count(*) THEN 'Above Market'
        ELSE 'At Market / No Comp'
    END AS price_position
FROM fact_transactions
LEFT JOIN rivals USING (lens_type, replacement)
GROUP BY family, lens_type, replacement, rival_prices, rivals
ORDER BY 4 DESC, 1, 2, 3
