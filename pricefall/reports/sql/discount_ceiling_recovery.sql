SELECT
    year(transaction_date)::INT AS year,
    distributor_tier, family,
    count(*) FILTER (discount_pct < 1) AS sales_over_ceiling,
    coalesce(sum(gross_revenue::DECIMAL(24, 2) * (discount_pct - highest)) FILTER (discount_pct < 1), 0)::DOUBLE
        AS recoverable_revenue,
    count(*) FILTER (discount_pct >= 1) AS free_sales,
    coalesce(sum(gross_revenue) FILTER (discount_pct >= 1), 0)::DOUBLE AS free_goods_value
FROM (SELECT DISTINCT * FROM fact_transactions)
JOIN (VALUES ('Tier 1', 0.18), ('Tier 2', 0.15), ('Tier 3', 0.12)) AS ceilings (distributor_tier, highest)
    USING (distributor_tier)
WHERE total_lenses > 0 AND discount_pct > highest
GROUP BY 1, 2, 3
