SELECT
    contract_id, distributor_id,
    status AS stored_status,
    end_date,
    strftime(end_date, '%b %Y') AS renewal_month,
    (end_date - DATE '2025-12-31')::INT AS days_left,
    CASE WHEN days_left < 0 THEN 'Expired' WHEN days_left <= 120 THEN 'Pending' ELSE 'Active' END AS state
FROM dim_contracts
