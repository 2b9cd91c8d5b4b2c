WITH calendar AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS day
    FROM fact_transactions
),
daily AS (
    SELECT distributor_id, transaction_date AS day, sum(total_lenses) AS bought
    FROM (SELECT DISTINCT * FROM fact_transactions)
    GROUP BY 1, 2
),
years AS (
    SELECT
        contract_id, year(day)::INT AS year, distributor_id, annual_volume_commitment::HUGEINT AS commitment,
        dayofyear(make_date(year(day), 12, 31)) AS year_days,
        count(*)::INT AS covered_days,
        coalesce(sum(bought), 0)::BIGINT AS lenses
    FROM dim_contracts
    JOIN calendar ON day BETWEEN start_date AND end_date
    LEFT JOIN daily USING (distributor_id, day)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT
    contract_id, year, distributor_id, covered_days, lenses,
    commitment * covered_days / year_days AS target_lenses,
    100 * lenses / nullif(target_lenses, 0) AS attainment_pct,
    lenses * year_days >= commitment * covered_days AS met
FROM years
