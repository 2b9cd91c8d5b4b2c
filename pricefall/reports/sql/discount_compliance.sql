WITH ranges (distributor_tier, low, high) AS (
    VALUES ('Tier 1', 0.13, 0.18), ('Tier 2', 0.10, 0.15), ('Tier 3', 0.08, 0.12)
),
latest AS (
    SELECT DISTINCT ON (distributor_id) distributor_id, contracted_discount AS agreed
    FROM dim_contracts
    ORDER BY end_date DESC, contract_id DESC
)
SELECT
    distributor_id,
    count(*) FILTER (discount_pct < low) AS below_range,
    count(*) FILTER (discount_pct BETWEEN low AND high) AS within_range,
    count(*) FILTER (discount_pct > high) AS above_range,
    count(*) FILTER (discount_pct IS NULL OR low IS NULL) AS unrated,
    sum(discount_pct) / count(discount_pct) AS avg_discount,
    agreed::DOUBLE AS contracted_discount,
    sum(discount_pct - agreed) / count(discount_pct) AS discount_gap
FROM fact_transactions
LEFT JOIN ranges USING (distributor_tier)
LEFT JOIN latest USING (distributor_id)
WHERE distributor_id IS NOT NULL
GROUP BY distributor_id, agreed
