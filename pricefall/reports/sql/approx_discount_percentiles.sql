WITH sorted AS (
    SELECT
        year(transaction_date)::INT AS year, quarter(transaction_date)::INT AS quarter, distributor_tier,
        count(*) AS n, list_sort(list(discount_pct::DOUBLE)) AS discounts
    FROM fact_transactions
    WHERE discount_pct IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    year, quarter, distributor_tier,
    n AS txn_count,
    discounts[ceil(0.10 * n)::BIGINT] AS p10,
    discounts[ceil(0.50 * n)::BIGINT] AS p50,
    discounts[ceil(0.90 * n)::BIGINT] AS p90,
    discounts[ceil(0.99 * n)::BIGINT] AS p99,
    discounts[n] AS max_discount
FROM sorted
