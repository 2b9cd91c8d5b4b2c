WITH purchases AS (
    SELECT DISTINCT *, transaction_date AS day
    FROM fact_transactions
    WHERE total_lenses > 0 AND distributor_id IS NOT NULL AND family IS NOT NULL
),
redemptions AS (
    SELECT
        r.transaction_id, r.rebate_promo_id AS promo_id, distributor_id, r.rebate_amount, r.net_revenue, r.day,
        bool_or(o.day < r.day AND o.family = r.family) AS had_family,
        bool_or(o.day < r.day AND o.lens_type = r.lens_type AND o.replacement = r.replacement) AS had_segment,
        bool_or(o.day > r.day AND o.family = r.family AND o.rebate_amount = 0) AS came_back
    FROM purchases r JOIN purchases o USING (distributor_id)
    WHERE r.rebate_amount > 0 AND r.rebate_promo_id IS NOT NULL AND abs(o.day - r.day) <= 180
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        day + 180 <= (SELECT max(transaction_date) FROM fact_transactions) AS is_followed,
        CASE
            WHEN day - 180 < (SELECT min(transaction_date) FROM fact_transactions) THEN 'unknown'
            WHEN had_family THEN 'existing'
            WHEN had_segment THEN 'switched'
            ELSE 'new'
        END AS buyer_kind
    FROM redemptions
)
SELECT
    promo_id, buyer_kind,
    count(*) AS redemptions,
    count(DISTINCT distributor_id) AS distributors,
    sum(rebate_amount)::DOUBLE AS rebate_cost,
    sum(net_revenue)::DOUBLE AS net_revenue,
    count(*) FILTER (is_followed) AS followed,
    count(*) FILTER (is_followed AND came_back) AS repurchased,
    repurchased / nullif(followed, 0) AS repurchase_rate
FROM judged
GROUP BY 1, 2
