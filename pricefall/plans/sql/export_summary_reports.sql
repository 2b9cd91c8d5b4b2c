WITH report_rows (report, revenue) AS (
    SELECT 'quarterly_kpi_summary', sum(net_revenue)
    FROM fact_transactions GROUP BY date_trunc('quarter', transaction_date)
    UNION ALL
    SELECT 'monthly_trend', sum(net_revenue) FROM fact_transactions GROUP BY date_trunc('month', transaction_date)
    UNION ALL
    SELECT 'product_family_analysis', sum(net_revenue) FROM fact_transactions GROUP BY family, lens_type, replacement
    UNION ALL
    SELECT 'distributor_scorecard', sum(net_revenue) FROM fact_transactions GROUP BY distributor_name, distributor_tier
    UNION ALL
    SELECT 'pricing_recommendations', sum(net_revenue)
    FROM fact_transactions SEMI JOIN dim_products USING (product_id)
    GROUP BY product_name, family, lens_type, replacement
    UNION ALL
    SELECT 'promotion_roi', sum(net_revenue)
    FROM fact_transactions LEFT JOIN dim_promotions ON promo_id = rebate_promo_id
    WHERE rebate_amount > 0
    GROUP BY promo_name, promo_type
)
SELECT report, count(revenue) AS row_count, coalesce(sum(revenue), 0)::DOUBLE AS net_revenue
FROM unnest([
    'quarterly_kpi_summary', 'monthly_trend', 'product_family_analysis',
    'distributor_scorecard', 'pricing_recommendations', 'promotion_roi'
]) AS reports (report)
LEFT JOIN report_rows USING (report)
GROUP BY report
