WITH sales AS (
    SELECT DISTINCT * FROM fact_transactions
),
measurable AS (
    SELECT *, (end_date - start_date + 1)::INT AS days, start_date - days AS opens, end_date + days AS closes
    FROM dim_promotions
    WHERE days > 0
        AND opens >= (SELECT min(transaction_date) FROM sales)
        AND closes <= (SELECT max(transaction_date) FROM sales)
),
compared AS (
    SELECT
        promo_id, net_revenue,
        coalesce(list_contains(eligible_families, family), false) AS promoted,
        (transaction_date >= start_date)::INT + (transaction_date > end_date)::INT AS period
    FROM measurable
    LEFT JOIN (SELECT * FROM sales WHERE family IS NOT NULL) ON transaction_date BETWEEN opens AND closes
)
SELECT
    promo_id,
    coalesce(sum(net_revenue) FILTER (promoted AND period = 0), 0)::DOUBLE AS promoted_before,
    coalesce(sum(net_revenue) FILTER (promoted AND period = 1), 0)::DOUBLE AS promoted_during,
    coalesce(sum(net_revenue) FILTER (promoted AND period = 2), 0)::DOUBLE AS promoted_after,
    coalesce(sum(net_revenue) FILTER (NOT promoted AND period = 0), 0)::DOUBLE AS control_before,
    coalesce(sum(net_revenue) FILTER (NOT promoted AND period = 1), 0)::DOUBLE AS control_during,
    coalesce(sum(net_revenue) FILTER (NOT promoted AND period = 2), 0)::DOUBLE AS control_after,
    promoted_during - promoted_before * control_during / nullif(control_before, 0) AS incremental_revenue,
    promoted_before * control_after / nullif(control_before, 0) - promoted_after AS dip_revenue,
    incremental_revenue - dip_revenue AS net_incremental_revenue,
    if(incremental_revenue > 0, 100 * dip_revenue / incremental_revenue, NULL) AS pull_forward_pct
FROM compared
GROUP BY promo_id
