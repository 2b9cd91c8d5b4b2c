SELECT
    promo_name, promo_type,
    count(*) AS redemptions,
    sum(net_revenue)::DOUBLE AS net_revenue,
    sum(rebate_amount)::DOUBLE AS rebate_cost,
    sum(gross_margin)::DOUBLE AS gross_margin,
    sum(net_revenue) / sum(rebate_amount) AS revenue_roi,
    sum(gross_margin) / sum(rebate_amount) - 1 AS net_roi
FROM fact_transactions
LEFT JOIN dim_promotions ON rebate_promo_id = promo_id
WHERE rebate_amount > 0
GROUP BY 1, 2
