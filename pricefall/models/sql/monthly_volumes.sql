SELECT
    family, month_start,
    sum(if(date_trunc('month', transaction_date) = month_start, total_lenses, 0))::BIGINT AS actual_lenses,
    sum(if(year(transaction_date) = 2024, total_lenses, 0)) / 12 AS baseline_lenses
FROM (
    SELECT *, make_date(2025, unnest(range(1, 13)), 1) AS month_start
    FROM (SELECT DISTINCT transaction_id, transaction_date, family, total_lenses FROM fact_transactions)
)
WHERE family IS NOT NULL
GROUP BY 1, 2
HAVING min(year(transaction_date)) < 2025
