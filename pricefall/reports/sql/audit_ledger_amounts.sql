WITH sales AS (
    SELECT DISTINCT *, 0.01 + 0.00005 * abs(total_lenses) AS rounding FROM fact_transactions
),
checks (transaction_id, checked_column, stored, expected, allowance) AS (
    SELECT transaction_id, 'total_lenses', total_lenses, quantity_boxes::BIGINT * lenses_per_box, 0 FROM sales
    UNION ALL
    SELECT
        transaction_id, 'net_price_per_lens', net_price_per_lens,
        list_price_per_lens * (1 - discount_pct), 0.0001 * (1 + abs(list_price_per_lens))
    FROM sales
    UNION ALL
    SELECT transaction_id, 'gross_revenue', gross_revenue, total_lenses * list_price_per_lens, rounding FROM sales
    UNION ALL
    SELECT transaction_id, 'net_revenue', net_revenue, total_lenses * net_price_per_lens, rounding FROM sales
    UNION ALL
    SELECT transaction_id, 'total_cogs', total_cogs, total_lenses * cogs_per_lens, rounding FROM sales
    UNION ALL
    SELECT transaction_id, 'gross_margin', gross_margin, net_revenue - total_cogs, 0.01 FROM sales
)
SELECT transaction_id, checked_column, stored::DOUBLE AS stored_value, expected::DOUBLE AS expected_value
FROM checks
WHERE abs(stored - expected) > allowance
