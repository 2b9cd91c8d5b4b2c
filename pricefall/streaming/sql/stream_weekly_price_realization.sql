WITH sales AS (
    SELECT DISTINCT
        *,
        date_trunc('week', transaction_date)::DATE AS week_start,
        epoch(posted_at) >= epoch(week_start + 21) AS late
    FROM fact_transactions
)
SELECT
    week_start, family,
    count(*) FILTER (NOT late) AS txn_count,
    coalesce(sum(total_lenses) FILTER (NOT late), 0)::BIGINT AS volume,
    coalesce(sum(net_revenue) FILTER (NOT late), 0)::DOUBLE AS net_revenue,
    sum(net_revenue) FILTER (NOT late) / nullif(volume, 0) AS asp,
    100 * sum(net_revenue) FILTER (NOT late) / nullif(sum(gross_revenue) FILTER (NOT late), 0) AS realization_pct,
    count(*) FILTER (late) AS late_count,
    coalesce(sum(net_revenue) FILTER (late), 0)::DOUBLE AS late_revenue
FROM sales
GROUP BY 1, 2
