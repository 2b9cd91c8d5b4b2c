SELECT
    transaction_id, promo_id, transaction_date, family,
    (row_number() OVER (PARTITION BY transaction_id ORDER BY priority))::INT AS precedence,
    reward_amount::DOUBLE AS reward_amount
FROM (SELECT DISTINCT ON (transaction_id) * FROM order_lines ORDER BY revision DESC)
JOIN dim_products USING (product_id)
JOIN dim_promotions ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
WHERE quantity_boxes > 0
