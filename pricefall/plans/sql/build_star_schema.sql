WITH orders AS (
    SELECT
        o.*, p.* EXCLUDE (product_id), d.distributor_name, d.tier, d.region,
        if(replacement = 'Daily', 90, 6) AS pack,
        quantity_boxes::BIGINT * pack AS lenses,
        list_price_per_lens::DECIMAL(20, 4) * if(month(transaction_date) >= 7, 1 + coalesce(price_uplift, 0), 1)
            AS list_price,
        list_price * (1 - discount_pct) AS net_price
    FROM (SELECT DISTINCT ON (transaction_id) * FROM order_lines ORDER BY revision DESC) o
    JOIN dim_products p USING (product_id)
    JOIN dim_distributors d USING (distributor_id)
    WHERE quantity_boxes > 0 AND discount_pct BETWEEN 0 AND 1
),
winners AS (
    SELECT transaction_id, arg_min(promo_id, priority) AS promo_id, arg_min(reward_amount, priority) AS reward
    FROM orders
    JOIN dim_promotions
        ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
    GROUP BY 1
)
SELECT
    transaction_id, transaction_date, product_id, product_name, family, lens_type, replacement,
    distributor_id, distributor_name, tier AS distributor_tier, region, quantity_boxes,
    pack AS lenses_per_box,
    lenses AS total_lenses,
    round(list_price, 4)::DOUBLE AS list_price_per_lens,
    discount_pct::DOUBLE AS discount_pct,
    round(net_price, 4)::DOUBLE AS net_price_per_lens,
    cogs_per_lens::DOUBLE AS cogs_per_lens,
    round(lenses * list_price, 2)::DOUBLE AS gross_revenue,
    round(lenses * net_price, 2)::DOUBLE AS net_revenue,
    round(lenses * cogs_per_lens, 2)::DOUBLE AS total_cogs,
    round(lenses * (net_price - cogs_per_lens), 2)::DOUBLE AS gross_margin,
    if(net_price > 0, round((1 - cogs_per_lens / net_price)::DECIMAL(38, 10), 4), 0)::DOUBLE AS margin_pct,
    if(redeemed AND reward IS NOT NULL, reward, 0)::DOUBLE AS rebate_amount,
    if(redeemed, promo_id, NULL) AS rebate_promo_id,
    month(transaction_date)::INT AS month,
    quarter(transaction_date)::INT AS quarter,
    strftime(transaction_date, '%b') AS month_name,
    year(transaction_date)::INT AS year,
    promo_id AS eligible_promo_id
FROM orders
LEFT JOIN winners USING (transaction_id)
