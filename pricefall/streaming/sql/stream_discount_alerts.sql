SELECT DISTINCT
    transaction_id, revision, distributor_id, tier,
    discount_pct::DOUBLE AS discount_pct,
    highest::DOUBLE AS max_discount,
    (discount_pct - highest)::DOUBLE AS excess_discount
FROM order_lines
JOIN dim_distributors USING (distributor_id)
JOIN (VALUES ('Tier 1', 0.18), ('Tier 2', 0.15), ('Tier 3', 0.12)) AS ceilings (tier, highest) USING (tier)
WHERE quantity_boxes > 0 AND discount_pct > highest
