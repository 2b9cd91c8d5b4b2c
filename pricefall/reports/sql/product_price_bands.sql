WITH sales AS (
    SELECT DISTINCT *, year(transaction_date)::INT AS year
    FROM fact_transactions
    WHERE total_lenses > 0 AND net_price_per_lens > 0
),
sorted AS (
    SELECT year, product_id, count(*) AS n, list(net_price_per_lens ORDER BY net_price_per_lens) AS prices
    FROM sales
    GROUP BY ALL
),
bands AS (
    SELECT
        year, product_id,
        prices[(n + 9) // 10] AS low, prices[(n + 1) // 2] AS middle, prices[(9 * n + 9) // 10] AS high
    FROM sorted
)
SELECT
    year, product_id,
    count(*) AS txn_count,
    low::DOUBLE AS p10_price,
    middle::DOUBLE AS median_price,
    high::DOUBLE AS p90_price,
    100 * (high - low) / middle AS band_width_pct,
    sum(greatest(middle - net_price_per_lens, 0) * total_lenses)::DOUBLE AS gain_at_median
FROM sales
JOIN bands USING (year, product_id)
GROUP BY year, product_id, low, middle, high
