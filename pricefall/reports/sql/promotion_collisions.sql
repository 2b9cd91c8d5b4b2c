WITH covered AS (
    SELECT
        promo_id, reward_amount, net_revenue, rebate_amount,
        first(promo_id) OVER by_priority AS winning_promo_id,
        first(reward_amount) OVER by_priority AS winning_reward
    FROM (SELECT DISTINCT * FROM fact_transactions)
    JOIN dim_promotions
        ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
    WINDOW by_priority AS (PARTITION BY transaction_id ORDER BY priority)
)
SELECT
    promo_id, winning_promo_id,
    count(*) AS lost_sales,
    sum(net_revenue)::DOUBLE AS net_revenue,
    count(*) FILTER (rebate_amount > 0) AS redeemed,
    sum(if(rebate_amount > 0, winning_reward - reward_amount, 0))::DOUBLE AS cost_of_priority
FROM covered
WHERE promo_id != winning_promo_id
GROUP BY 1, 2
