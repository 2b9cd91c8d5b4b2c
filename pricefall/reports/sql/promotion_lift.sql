WITH sales AS (
    SELECT DISTINCT * FROM fact_transactions
),
measurable AS (
    SELECT *, start_date - (end_date - start_date + 1)::INT AS opens
    FROM dim_promotions
    WHERE start_date <= end_date
        AND opens >= (SELECT min(transaction_date) FROM sales)
        AND end_date <= (SELECT max(transaction_date) FROM sales)
),
compared AS (
    SELECT
        promo_id, net_revenue,
        coalesce(list_contains(eligible_families, family), false) AS promoted,
        transaction_date >= start_date AS during
    FROM measurable
    LEFT JOIN (SELECT * FROM sales WHERE family IS NOT NULL) ON transaction_date BETWEEN opens AND end_date
),
costs AS (
    SELECT rebate_promo_id AS promo_id, sum(rebate_amount) AS cost FROM sales GROUP BY 1
)
SELECT
    promo_id,
    coalesce(sum(net_revenue) FILTER (promoted AND NOT during), 0)::DOUBLE AS promoted_before,
    coalesce(sum(net_revenue) FILTER (promoted AND during), 0)::DOUBLE AS promoted_during,
    coalesce(sum(net_revenue) FILTER (NOT promoted AND NOT during), 0)::DOUBLE AS control_before,
    coalesce(sum(net_revenue) FILTER (NOT promoted AND during), 0)::DOUBLE AS control_during,
    promoted_during - promoted_before * control_during / nullif(control_before, 0) AS incremental_revenue,
    coalesce(cost, 0)::DOUBLE AS rebate_cost,
    incremental_revenue / nullif(rebate_cost, 0) AS incremental_roi
FROM compared
LEFT JOIN costs USING (promo_id)
GROUP BY promo_id, cost
