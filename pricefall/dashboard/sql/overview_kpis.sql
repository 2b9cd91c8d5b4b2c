WITH quarters AS (
    SELECT
        year(transaction_date)::INT AS year,
        quarter(transaction_date) AS q,
        trunc(sum(net_revenue))::BIGINT AS revenue,
        trunc(sum(rebate_amount))::BIGINT AS rebate,
        round((sum(net_revenue) / nullif(sum(total_lenses), 0))::DECIMAL(38, 10), 4) AS asp,
        count(*) AS sales,
        sum(total_lenses) AS lenses
    FROM fact_transactions
    GROUP BY 1, 2
),
years AS (
    SELECT year, sum(revenue)::BIGINT AS revenue, sum(sales)::BIGINT AS sales, sum(lenses)::BIGINT AS lenses
    FROM quarters
    GROUP BY 1
)
SELECT
    y.year,
    q4.revenue AS q4_revenue,
    round((100 * q4.revenue / nullif(q3.revenue, 0) - 100)::DECIMAL(38, 10), 1)::DOUBLE AS revenue_change_pct,
    q4.asp::DOUBLE AS q4_asp,
    round((100 * q4.asp / nullif(q1.asp, 0) - 100)::DECIMAL(38, 10), 1)::DOUBLE AS asp_change_pct,
    q4.rebate AS q4_rebate,
    round((100 * q4.rebate / nullif(q3.rebate, 0) - 100)::DECIMAL(38, 10), 0)::DOUBLE AS rebate_change_pct,
    round((100 * q4.rebate / nullif(q4.revenue, 0))::DECIMAL(38, 10), 0)::DOUBLE AS rebate_share_pct,
    y.revenue AS year_revenue,
    '$' || round(y.revenue * 0.000001, 1) || 'M' AS revenue_label,
    y.sales AS transactions,
    y.lenses
FROM years y
LEFT JOIN quarters q1 ON q1.year = y.year AND q1.q = 1
LEFT JOIN quarters q3 ON q3.year = y.year AND q3.q = 3
LEFT JOIN quarters q4 ON q4.year = y.year AND q4.q = 4
