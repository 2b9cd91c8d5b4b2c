SELECT
    count(*) AS transactions,
    (SELECT count(*) FROM dim_products) AS products,
    (SELECT count(DISTINCT family) FROM dim_products) AS families,
    (SELECT count(*) FROM dim_distributors) AS distributors,
    (SELECT count(*) FROM dim_promotions) AS promotions,
    (SELECT count(*) FROM dim_contracts) AS contracts,
    (SELECT count(*) FROM dim_competitors) AS competitors,
    sum(net_revenue)::DOUBLE AS net_revenue,
    sum(net_revenue) / nullif(sum(total_lenses), 0) AS asp,
    avg(margin_pct) AS avg_margin,
    sum(rebate_amount)::DOUBLE AS rebate_payout,
    count(*) FILTER (rebate_amount > 0) AS rebated_sales,
    avg((rebate_amount > 0)::INT) AS rebated_share
FROM fact_transactions
