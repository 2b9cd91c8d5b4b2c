WITH covered AS (
    SELECT year(transaction_date) AS year, promo_name, promo_type, rebate_amount
    FROM fact_transactions
    JOIN dim_promotions
        ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
    QUALIFY priority = min(priority) OVER (PARTITION BY transaction_id)
),
rates AS (
    SELECT year, promo_name, promo_type, 100 * avg((rebate_amount > 0)::INT) AS rate FROM covered GROUP BY ALL
),
paid AS (
    SELECT
        year(transaction_date)::INT AS year, promo_name, promo_type,
        trunc(sum(rebate_amount)) AS spend, trunc(sum(net_revenue)) AS revenue
    FROM fact_transactions
    JOIN dim_promotions ON promo_id = rebate_promo_id
    WHERE rebate_amount > 0
    GROUP BY 1, 2, 3
)
SELECT
    p.year,
    count(*) AS campaigns,
    sum(spend)::BIGINT AS total_spend,
    sum(revenue)::BIGINT AS promo_revenue,
    round((promo_revenue / nullif(total_spend, 0))::DECIMAL(38, 10), 1)::DOUBLE AS blended_roi,
    round((avg(rate))::DECIMAL(38, 10), 1)::DOUBLE AS avg_redemption_pct,
    100::DOUBLE AS avg_recorded_pct
FROM paid p
LEFT JOIN rates r ON r.year = p.year AND r.promo_name = p.promo_name AND r.promo_type IS NOT DISTINCT FROM p.promo_type
GROUP BY 1
