SELECT
    transaction_id, revision,
    CASE
        WHEN revision < max(revision) OVER (PARTITION BY transaction_id) THEN 'superseded'
        WHEN quantity_boxes = 0 THEN 'cancelled'
        WHEN product_name IS NULL THEN 'unknown_product'
        WHEN distributor_name IS NULL THEN 'unknown_distributor'
        WHEN (quantity_boxes > 0) IS NOT TRUE THEN 'bad_quantity'
        WHEN (discount_pct BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_discount'
        ELSE 'valid'
    END AS status,
    copies
FROM (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_distributors USING (distributor_id)
