WITH figures AS (
    SELECT
        family,
        date_trunc('quarter', transaction_date) AS opens,
        round(sum(net_revenue)) AS revenue,
        sum(total_lenses)::BIGINT AS lenses,
        round((sum(net_revenue) / nullif(sum(total_lenses), 0))::DECIMAL(38, 10), 4) AS price
    FROM fact_transactions
    GROUP BY 1, 2
)
SELECT
    f.family,
    year(f.opens)::INT AS year,
    quarter(f.opens)::INT AS current_quarter,
    f.revenue::DOUBLE AS curr_revenue,
    earlier.revenue::DOUBLE AS prev_revenue,
    round((100 * f.revenue / nullif(earlier.revenue, 0) - 100)::DECIMAL(38, 10), 1)::DOUBLE AS revenue_growth_pct,
    f.price::DOUBLE AS curr_asp,
    earlier.price::DOUBLE AS prev_asp,
    round((100 * f.price / nullif(earlier.price, 0) - 100)::DECIMAL(38, 10), 1)::DOUBLE AS asp_change_pct,
    f.lenses AS curr_volume,
    round((100 * f.lenses / nullif(earlier.lenses, 0) - 100)::DECIMAL(38, 10), 1)::DOUBLE AS volume_growth_pct
FROM figures f
LEFT JOIN figures earlier ON earlier.family = f.family AND earlier.opens + INTERVAL 3 MONTH = f.opens
WHERE month(f.opens) != 1
ORDER BY 1, 2, 3
