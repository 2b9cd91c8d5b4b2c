WITH begun AS (
    SELECT * FROM dim_contracts WHERE start_date <= DATE '2025-12-31'
),
sales AS (
    SELECT DISTINCT f.*, (SELECT max(end_date) FROM begun WHERE distributor_id = f.distributor_id) AS ends
    FROM fact_transactions f
    WHERE distributor_id IS NOT NULL AND year(transaction_date) = 2025
)
SELECT
    CASE
        WHEN ends IS NULL THEN 'No contract'
        WHEN ends < DATE '2025-12-31' THEN 'Expired'
        WHEN ends <= DATE '2025-12-31' + 120 THEN 'Pending'
        ELSE 'Active'
    END AS state,
    if(ends >= DATE '2025-12-31', date_trunc('month', ends)::DATE, NULL) AS renewal_month,
    count(DISTINCT distributor_id) AS distributors,
    sum(net_revenue)::DOUBLE AS net_revenue,
    100 * sum(net_revenue) / (SELECT nullif(sum(net_revenue), 0) FROM sales) AS share_pct
FROM sales
GROUP BY 1, 2
