WITH campaigns AS (
    SELECT
        promo_name, promo_type, reward_amount,
        count(*) AS sales,
        count(*) FILTER (rebate_amount > 0) AS paid,
        sum(net_revenue) AS revenue,
        sum(rebate_amount) AS cost,
        sum(gross_margin) AS margin
    FROM dim_promotions
    JOIN fact_transactions ON rebate_promo_id = promo_id
    GROUP BY ALL
)
SELECT
    promo_name, promo_type,
    reward_amount::DOUBLE AS reward_per_redemption,
    sales AS total_txns,
    paid AS redeemed_txns,
    round((100 * paid / sales)::DECIMAL(38, 10), 1)::DOUBLE AS redemption_rate_pct,
    round(revenue)::DOUBLE AS total_net_revenue,
    round(cost)::DOUBLE AS total_rebate_cost,
    round((revenue / nullif(cost, 0))::DECIMAL(38, 10), 1)::DOUBLE AS revenue_to_rebate_ratio,
    round(margin)::DOUBLE AS gross_margin_after_cogs,
    round((margin / nullif(cost, 0) - 1)::DECIMAL(38, 10), 1)::DOUBLE AS net_promo_roi
FROM campaigns
ORDER BY net_promo_roi DESC NULLS LAST, 1, 2, 3
