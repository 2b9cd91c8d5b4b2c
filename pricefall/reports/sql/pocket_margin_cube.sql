SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(year) = 0, 'year', NULL),
        if(grouping(region) = 0, 'region', NULL),
        if(grouping(distributor_tier) = 0, 'distributor_tier', NULL),
        if(grouping(family) = 0, 'family', NULL)
    ), ''), 'total') AS grouped_by,
    year, region, distributor_tier, family,
    count(*) AS txn_count,
    sum(gross_revenue)::DOUBLE AS gross_revenue,
    (sum(gross_revenue) - sum(net_revenue))::DOUBLE AS discounts,
    sum(net_revenue)::DOUBLE AS net_revenue,
    sum(rebate_amount)::DOUBLE AS rebates,
    sum(net_revenue - rebate_amount)::DOUBLE AS pocket_revenue,
    sum(gross_margin - rebate_amount)::DOUBLE AS pocket_margin,
    pocket_revenue / nullif(sum(total_lenses), 0) AS pocket_price
FROM (SELECT DISTINCT *, year(transaction_date)::INT AS year FROM fact_transactions)
GROUP BY CUBE (year, region, distributor_tier, family)
HAVING count(*) > 0
