WITH sales AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(posted_at))::DATE - last_day(transaction_date) AS days_after
    FROM fact_transactions
)
SELECT
    year(transaction_date)::INT AS year,
    month(transaction_date)::INT AS month,
    sum(net_revenue)::DOUBLE AS net_revenue,
    100 * sum(if(days_after <= 0, net_revenue, 0)) / nullif(sum(net_revenue), 0) AS booked_by_day_0_pct,
    100 * sum(if(days_after <= 7, net_revenue, 0)) / nullif(sum(net_revenue), 0) AS booked_by_day_7_pct,
    100 * sum(if(days_after <= 30, net_revenue, 0)) / nullif(sum(net_revenue), 0) AS booked_by_day_30_pct,
    greatest(max(days_after), 0)::INT AS days_to_last_booking
FROM sales
GROUP BY 1, 2
