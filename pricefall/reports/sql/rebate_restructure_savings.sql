WITH newest AS (
    SELECT promo_id, family, arg_max(proposed_reward, proposal_id) AS reward FROM reward_proposals GROUP BY ALL
)
SELECT
    f.rebate_promo_id AS promo_id,
    f.family,
    count(*) AS redemptions,
    sum(rebate_amount)::DOUBLE AS paid,
    reward::DOUBLE AS proposed_reward,
    sum(coalesce(reward, rebate_amount))::DOUBLE AS proposed_cost,
    sum(rebate_amount - coalesce(reward, rebate_amount))::DOUBLE AS savings
FROM fact_transactions f
LEFT JOIN newest n ON n.promo_id = f.rebate_promo_id AND n.family = f.family
WHERE rebate_amount > 0
GROUP BY f.rebate_promo_id, f.family, reward
