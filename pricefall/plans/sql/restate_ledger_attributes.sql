WITH compared (transaction_id, attribute, old_value, new_value) AS (
    SELECT
        transaction_id,
        unnest(['product_name', 'family', 'lens_type', 'replacement']),
        unnest([f.product_name, f.family, f.lens_type, f.replacement]),
        unnest([p.product_name, p.family, p.lens_type, p.replacement])
    FROM fact_transactions f
    JOIN dim_products p USING (product_id)
    UNION
    SELECT
        transaction_id,
        unnest(['distributor_name', 'distributor_tier', 'region']),
        unnest([f.distributor_name, f.distributor_tier, f.region]),
        unnest([d.distributor_name, d.tier, d.region])
    FROM fact_transactions f
    JOIN dim_distributors d USING (distributor_id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
