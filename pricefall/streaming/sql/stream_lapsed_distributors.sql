SELECT
    distributor_id,
    transaction_date AS last_sale_date,
    lead(transaction_date) OVER (PARTITION BY distributor_id ORDER BY transaction_date) AS next_sale_date,
    (coalesce(next_sale_date, latest) - transaction_date)::INT AS days_silent
FROM (
    SELECT DISTINCT distributor_id, transaction_date, (SELECT max(transaction_date) FROM fact_transactions) AS latest
    FROM fact_transactions
    WHERE distributor_id IS NOT NULL AND total_lenses > 0
)
QUALIFY days_silent > 90
