WITH orders AS (
    SELECT DISTINCT *, if(month(transaction_date) >= 7, 1 + coalesce(price_uplift, 0), 1) AS uplift
    FROM order_lines
    JOIN dim_products USING (product_id)
    JOIN dim_distributors USING (distributor_id)
    WHERE quantity_boxes > 0 AND discount_pct BETWEEN 0 AND 1
),
winners AS (
    SELECT transaction_id, revision, arg_min(promo_id, priority) AS promo_id, arg_min(reward_amount, priority) AS reward
    FROM orders
    JOIN dim_promotions
        ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
    GROUP BY 1, 2
)
SELECT
    transaction_id, revision, transaction_date, family,
    tier AS distributor_tier,
    quantity_boxes::BIGINT * if(replacement = 'Daily', 90, 6) AS total_lenses,
    round(total_lenses * list_price_per_lens * (1 - discount_pct) * uplift, 2)::DOUBLE AS net_revenue,
    promo_id AS eligible_promo_id,
    if(redeemed AND reward IS NOT NULL, reward, 0)::DOUBLE AS rebate_amount
FROM orders
LEFT JOIN winners USING (transaction_id, revision)
