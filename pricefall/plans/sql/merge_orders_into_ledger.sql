WITH orders AS (
    SELECT DISTINCT ON (transaction_id) * FROM order_lines ORDER BY revision DESC
),
priced AS (
    SELECT
        transaction_id,
        if(transaction_id IN (SELECT transaction_id FROM fact_transactions), 'updated', 'inserted') AS origin,
        transaction_date, product_id, distributor_id,
        quantity_boxes::BIGINT * if(replacement = 'Daily', 90, 6) AS total_lenses,
        round(
            total_lenses * list_price_per_lens * (1 - discount_pct)
                * if(month(transaction_date) >= 7, 1 + coalesce(price_uplift, 0), 1),
            2
        )::DOUBLE AS net_revenue,
        (
            SELECT coalesce(arg_min(reward_amount, priority), 0)::DOUBLE
            FROM dim_promotions
            WHERE redeemed AND list_contains(eligible_families, family)
                AND transaction_date BETWEEN start_date AND end_date
        ) AS rebate_amount
    FROM orders
    JOIN dim_products USING (product_id)
    JOIN dim_distributors USING (distributor_id)
    WHERE quantity_boxes > 0 AND discount_pct BETWEEN 0 AND 1
)
SELECT * FROM priced
UNION
SELECT
    transaction_id, 'kept', transaction_date, product_id, distributor_id, total_lenses,
    net_revenue::DOUBLE, rebate_amount::DOUBLE
FROM fact_transactions
WHERE transaction_id NOT IN (SELECT transaction_id FROM priced)
    AND transaction_id NOT IN (SELECT transaction_id FROM orders WHERE quantity_boxes = 0)
