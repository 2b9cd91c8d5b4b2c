WITH covered AS (
    SELECT year(transaction_date) AS year, promo_name, promo_type, rebate_amount
    FROM fact_transactions
    JOIN dim_promotions
        ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
    QUALIFY priority = min(priority) OVER (PARTITION BY transaction_id)
),
campaigns AS (
    SELECT
        year(transaction_date)::INT AS year, promo_name, promo_type,
        count(*) AS redemptions, sum(rebate_amount) AS cost, sum(net_revenue) AS sold
    FROM fact_transactions
    JOIN dim_promotions ON promo_id = rebate_promo_id
    WHERE rebate_amount > 0
    GROUP BY 1, 2, 3
)
SELECT
    year, promo_name, promo_type,
    (SELECT trunc(arg_min(reward_amount, priority)) FROM dim_promotions WHERE promo_name = c.promo_name)::BIGINT
        AS reward,
    redemptions,
    trunc(cost)::BIGINT AS spend,
    trunc(sold)::BIGINT AS revenue,
    100::DOUBLE AS recorded_pct,
    (
        SELECT round((100 * avg((rebate_amount > 0)::INT))::DECIMAL(38, 10), 1)::DOUBLE
        FROM covered
        WHERE year = c.year AND promo_name = c.promo_name AND promo_type IS NOT DISTINCT FROM c.promo_type
    ) AS redemption_pct,
    round((sold / cost)::DECIMAL(38, 10), 1)::DOUBLE AS roi,
    CASE WHEN sold >= 3 * cost THEN 'g' WHEN sold >= 1.5 * cost THEN 'a' ELSE 'r' END AS status
FROM campaigns c
