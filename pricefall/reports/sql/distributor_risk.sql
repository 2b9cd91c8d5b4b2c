WITH latest AS (
    SELECT DISTINCT ON (distributor_id) distributor_id, end_date
    FROM dim_contracts
    ORDER BY end_date DESC, contract_id DESC
),
accounts AS (
    SELECT
        distributor_id,
        coalesce(sum(net_revenue) FILTER (year(transaction_date) = 2025), 0) AS revenue,
        coalesce(sum(net_revenue) FILTER (year(transaction_date) = 2024), 0) AS earlier,
        (SELECT sum(net_revenue) FROM fact_transactions WHERE year(transaction_date) = 2025) AS total
    FROM dim_distributors
    LEFT JOIN fact_transactions USING (distributor_id)
    GROUP BY 1
)
SELECT
    distributor_id,
    100 * revenue / nullif(total, 0) AS share_pct,
    100 * (revenue - earlier) / nullif(earlier, 0) AS growth_pct,
    CASE
        WHEN end_date < DATE '2025-12-31' THEN 'Expired'
        WHEN end_date <= DATE '2025-12-31' + 120 THEN 'Pending'
        WHEN end_date IS NOT NULL THEN 'Active'
    END AS contract_state,
    strftime(end_date, '%b %Y') AS renewal_month,
    CASE
        WHEN share_pct::DECIMAL(38, 10) >= 30 THEN 'Concentration'
        WHEN growth_pct < 0 THEN 'Declining'
        WHEN contract_state != 'Active' THEN 'Renewal'
        ELSE 'Stable'
    END AS risk,
    CASE risk WHEN 'Declining' THEN 'red' WHEN 'Stable' THEN 'green' ELSE 'amber' END AS severity
FROM accounts
LEFT JOIN latest USING (distributor_id)
