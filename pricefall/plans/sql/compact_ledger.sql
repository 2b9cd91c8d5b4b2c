SELECT
    year(transaction_date)::INT AS year,
    month(transaction_date)::INT AS month,
    sum(copies)::BIGINT AS rows_in,
    count(*) AS rows_out,
    sum(total_lenses)::BIGINT AS total_lenses,
    sum(net_revenue)::DOUBLE AS net_revenue,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM (SELECT *, count(*) AS copies FROM fact_transactions GROUP BY ALL)
GROUP BY 1, 2
