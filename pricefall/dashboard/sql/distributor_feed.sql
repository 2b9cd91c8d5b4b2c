WITH buyers AS (
    SELECT
        year(transaction_date)::INT AS year, distributor_name, distributor_tier,
        sum(net_revenue) AS revenue, sum(total_lenses) AS lenses,
        avg(discount_pct) AS discount, avg(margin_pct) AS margin
    FROM fact_transactions
    GROUP BY 1, 2, 3
),
years AS (
    SELECT year, nullif(sum(revenue), 0) AS total, total / nullif(sum(lenses), 0) AS price FROM buyers GROUP BY 1
)
SELECT
    b.year, b.distributor_name, b.distributor_tier,
    round((100 * b.revenue / total)::DECIMAL(38, 10), 1)::DOUBLE AS share_pct,
    round((100 * b.revenue / nullif(b.lenses, 0) / price)::DECIMAL(38, 10), 0)::BIGINT AS price_index,
    CASE WHEN price_index < 100 THEN 'below' WHEN price_index <= 103 THEN 'par' WHEN price_index > 103 THEN 'above' END
        AS index_band,
    round((100 * b.discount)::DECIMAL(38, 10), 1)::DOUBLE AS discount_pct,
    round((100 * b.margin)::DECIMAL(38, 10), 1)::DOUBLE AS margin_pct,
    coalesce(printf('%+d%%', round((100 * b.revenue / nullif(p.revenue, 0) - 100)::DECIMAL(38, 10), 0)::BIGINT), 'N/A')
        AS growth_label
FROM buyers b
JOIN years y ON y.year = b.year
LEFT JOIN buyers p
    ON p.year = b.year - 1
    AND p.distributor_name IS NOT DISTINCT FROM b.distributor_name
    AND p.distributor_tier IS NOT DISTINCT FROM b.distributor_tier
