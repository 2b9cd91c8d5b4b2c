WITH events AS (
    SELECT *, false AS is_deleted FROM dim_contracts
    UNION ALL BY NAME
    (SELECT DISTINCT ON (contract_id, changed_at) * FROM contract_updates ORDER BY update_id DESC)
),
states AS (
    SELECT *, if(is_deleted, [], [
        distributor_id, distributor_name, start_date::TEXT, end_date::TEXT, status,
        contracted_discount::TEXT, annual_volume_commitment::TEXT
    ]) AS state
    FROM events
),
changes AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY contract_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    contract_id,
    (sum((NOT is_deleted)::INT) OVER timeline)::INT AS version,
    changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to,
    distributor_id, distributor_name, start_date, end_date, status,
    contracted_discount::DOUBLE AS contracted_discount,
    annual_volume_commitment
FROM changes
WINDOW timeline AS (PARTITION BY contract_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
