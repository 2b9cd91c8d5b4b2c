WITH halves AS (
    SELECT
        year(transaction_date)::INT AS year,
        family,
        coalesce(sum(total_lenses) FILTER (month(transaction_date) < 7), 0)::BIGINT AS volume_before,
        coalesce(sum(total_lenses) FILTER (month(transaction_date) >= 7), 0)::BIGINT AS volume_after,
        sum(net_revenue) FILTER (month(transaction_date) < 7) / nullif(volume_before, 0) AS asp_before,
        sum(net_revenue) FILTER (month(transaction_date) >= 7) / nullif(volume_after, 0) AS asp_after
    FROM fact_transactions
    GROUP BY 1, 2
)
SELECT
    year, family, asp_before, asp_after,
    100 * (asp_after - asp_before) / nullif(asp_before, 0) AS asp_change_pct,
    volume_before, volume_after,
    100 * (volume_after - volume_before) / nullif(volume_before, 0) AS volume_change_pct
FROM halves
