WITH sales AS (
    SELECT DISTINCT ON (transaction_id) f.*, c.contract_id, f.discount_pct - c.contracted_discount AS excess
    FROM fact_transactions f
    LEFT JOIN dim_contracts c
        ON c.distributor_id = f.distributor_id AND f.transaction_date BETWEEN c.start_date AND c.end_date
    WHERE f.distributor_id IS NOT NULL
    ORDER BY c.end_date DESC, c.contract_id DESC
)
SELECT
    distributor_id, contract_id,
    count(*) AS txn_count,
    sum(net_revenue)::DOUBLE AS net_revenue,
    count(*) FILTER (excess > 0) AS over_contract,
    coalesce(sum(gross_revenue::DECIMAL(24, 2) * excess) FILTER (excess > 0), 0)::DOUBLE AS leakage
FROM sales
GROUP BY 1, 2
