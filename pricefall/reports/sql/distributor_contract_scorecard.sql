WITH latest AS (
    SELECT DISTINCT ON (distributor_id) distributor_id, status, end_date, contracted_discount
    FROM dim_contracts
    ORDER BY end_date DESC, contract_id DESC
),
sales AS (
    SELECT *
    FROM (SELECT * EXCLUDE (distributor_name, region) FROM fact_transactions)
    JOIN dim_distributors USING (distributor_id)
    LEFT JOIN latest USING (distributor_id)
),
portfolio AS (
    SELECT nullif(sum(net_revenue), 0) AS revenue, revenue / nullif(sum(total_lenses), 0) AS price FROM sales
)
SELECT
    distributor_name, tier, region,
    count(*) AS txn_count,
    round(sum(net_revenue))::DOUBLE AS net_revenue,
    round((100 * sum(net_revenue) / (SELECT revenue FROM portfolio))::DECIMAL(38, 10), 1)::DOUBLE AS revenue_share_pct,
    round((100 * avg(discount_pct))::DECIMAL(38, 10), 1)::DOUBLE AS avg_discount_pct,
    round((avg(net_price_per_lens))::DECIMAL(38, 10), 4)::DOUBLE AS avg_net_price,
    round((100 * avg(net_price_per_lens) / (SELECT price FROM portfolio))::DECIMAL(38, 10), 0)::DOUBLE
        AS net_price_index,
    round((100 * avg(margin_pct))::DECIMAL(38, 10), 1)::DOUBLE AS avg_margin_pct,
    status AS contract_status,
    end_date AS contract_end_date,
    round(100 * contracted_discount, 1)::DOUBLE AS contracted_discount_pct
FROM sales
GROUP BY distributor_name, tier, region, status, end_date, contracted_discount
