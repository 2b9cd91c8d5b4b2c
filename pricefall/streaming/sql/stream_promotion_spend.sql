WITH days AS (
    SELECT
        promo_id, transaction_date,
        count(*) AS redemptions,
        sum(rebate_amount) AS paid,
        sum(sum(rebate_amount)) OVER so_far AS cost,
        sum(sum(net_revenue)) OVER so_far AS revenue
    FROM (SELECT DISTINCT * FROM fact_transactions WHERE rebate_amount > 0)
    JOIN dim_promotions ON promo_id = rebate_promo_id
    GROUP BY 1, 2
    WINDOW so_far AS (PARTITION BY promo_id ORDER BY transaction_date)
)
SELECT
    promo_id, transaction_date, redemptions,
    paid::DOUBLE AS spend,
    cost::DOUBLE AS spend_to_date,
    revenue::DOUBLE AS revenue_to_date,
    revenue / cost AS roi_to_date,
    CASE WHEN revenue >= 3 * cost THEN 'High ROI' WHEN revenue >= 1.5 * cost THEN 'Moderate' ELSE 'Below Target' END
        AS status
FROM days
