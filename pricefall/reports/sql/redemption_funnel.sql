WITH covered AS (
    SELECT promo_id, rebate_amount, priority = min(priority) OVER (PARTITION BY transaction_id) AS wins
    FROM fact_transactions
    JOIN dim_promotions
        ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
)
SELECT
    promo_id, promo_type,
    count(wins) AS eligible,
    count(*) FILTER (wins) AS attributed,
    count(*) FILTER (wins AND rebate_amount > 0) AS redeemed,
    redeemed / nullif(attributed, 0) AS redemption_rate,
    CASE promo_type
        WHEN 'New Fit' THEN 0.45 WHEN 'Repurchase' THEN 0.52 WHEN 'Annual' THEN 0.40 WHEN 'Switch' THEN 0.35 ELSE 0.30
    END::DOUBLE AS expected_rate
FROM dim_promotions
LEFT JOIN covered USING (promo_id)
GROUP BY 1, 2
