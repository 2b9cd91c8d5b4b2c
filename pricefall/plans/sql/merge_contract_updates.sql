WITH deciding AS (
    SELECT DISTINCT ON (contract_id) * FROM contract_updates ORDER BY changed_at DESC, update_id DESC
)
SELECT
    contract_id, distributor_id, distributor_name, start_date, end_date, status,
    contracted_discount::DOUBLE AS contracted_discount,
    annual_volume_commitment,
    update_id AS last_update_id
FROM (
    SELECT * FROM deciding WHERE NOT is_deleted
    UNION ALL BY NAME
    SELECT * FROM dim_contracts ANTI JOIN deciding USING (contract_id)
)
