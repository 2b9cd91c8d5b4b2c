WITH claims AS (
    SELECT DISTINCT * FROM fact_transactions WHERE rebate_amount != 0 OR rebate_promo_id IS NOT NULL
),
covering AS (
    SELECT transaction_id, list(promo_id ORDER BY priority) AS promos, arg_min(reward_amount, priority) AS reward
    FROM claims
    JOIN dim_promotions
        ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
    GROUP BY 1
)
SELECT
    transaction_id, rebate_promo_id,
    promos[1] AS expected_promo_id,
    CASE
        WHEN rebate_promo_id IS NULL THEN 'no_promotion'
        WHEN rebate_promo_id NOT IN (SELECT promo_id FROM dim_promotions) THEN 'unknown_promotion'
        WHEN promos IS NULL OR NOT list_contains(promos, rebate_promo_id) THEN 'not_eligible'
        WHEN rebate_promo_id != promos[1] THEN 'outranked'
        WHEN rebate_amount != reward THEN 'wrong_amount'
        ELSE 'ok'
    END AS finding,
    rebate_amount::DOUBLE AS rebate_amount,
    (rebate_amount - coalesce(reward, 0))::DOUBLE AS overpaid
FROM claims
LEFT JOIN covering USING (transaction_id)
