WITH sales AS (
    SELECT
        transaction_date,
        quantity_boxes::BIGINT * if(replacement = 'Daily', 90, 6) AS lenses,
        if(month(transaction_date) >= 7, 1 + coalesce(price_uplift, 0), 1) AS uplift,
        round(lenses * list_price_per_lens * (1 - discount_pct) * uplift, 2) AS revenue,
        (
            SELECT coalesce(arg_min(reward_amount, priority), 0)
            FROM dim_promotions
            WHERE redeemed AND list_contains(eligible_families, family)
                AND transaction_date BETWEEN start_date AND end_date
        ) AS rebate
    FROM (SELECT DISTINCT ON (transaction_id) * FROM order_lines ORDER BY revision DESC)
    JOIN dim_products USING (product_id)
    JOIN dim_distributors USING (distributor_id)
    WHERE quantity_boxes > 0 AND discount_pct BETWEEN 0 AND 1
)
SELECT
    year(transaction_date)::INT AS year,
    quarter(transaction_date)::INT AS quarter,
    count(*) AS transactions,
    sum(lenses)::BIGINT AS total_lenses,
    sum(revenue)::DOUBLE AS net_revenue,
    sum(rebate)::DOUBLE AS rebate_spend,
    net_revenue / total_lenses AS asp
FROM sales
GROUP BY 1, 2
