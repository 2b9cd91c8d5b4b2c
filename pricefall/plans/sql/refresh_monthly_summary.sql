SELECT
    year(transaction_date)::INT AS year,
    month(transaction_date)::INT AS month,
    family,
    count(*) AS txn_count,
    sum(total_lenses)::BIGINT AS volume,
    sum(net_revenue)::DOUBLE AS net_revenue,
    sum(rebate_amount)::DOUBLE AS rebate_spend,
    sum(net_revenue) / nullif(volume, 0) AS asp,
    count(DISTINCT booked_in)::INT AS loads,
    sum(if(booked_in > year(transaction_date), net_revenue, 0))::DOUBLE AS restated_revenue
FROM (SELECT DISTINCT *, year(make_timestamp(epoch_us(posted_at))) AS booked_in FROM fact_transactions)
GROUP BY 1, 2, 3
