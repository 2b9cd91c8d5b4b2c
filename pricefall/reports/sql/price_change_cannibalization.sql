WITH monthly AS (
    SELECT
        product_id, p.lens_type, p.replacement,
        date_trunc('month', transaction_date)::DATE AS month_start,
        sum(total_lenses) AS lenses,
        sum(total_lenses * (f.list_price_per_lens * 10000)::HUGEINT) AS worth
    FROM (SELECT DISTINCT * FROM fact_transactions) f
    JOIN dim_products p USING (product_id)
    WHERE total_lenses > 0 AND f.list_price_per_lens > 0 AND p.lens_type IS NOT NULL AND p.replacement IS NOT NULL
    GROUP BY ALL
),
rises AS (
    SELECT m.*, 100 * (m.worth * prior.lenses / (prior.worth * m.lenses) - 1) AS price_change_pct
    FROM monthly m
    JOIN monthly prior ON prior.product_id = m.product_id AND prior.month_start + INTERVAL 1 MONTH = m.month_start
    WHERE 100 * m.worth * prior.lenses >= 101 * prior.worth * m.lenses
        AND m.month_start - INTERVAL 2 MONTH > (SELECT min(transaction_date) FROM fact_transactions)
        AND m.month_start + INTERVAL 2 MONTH <= (SELECT max(transaction_date) FROM fact_transactions)
),
around AS (
    SELECT
        r.product_id, r.month_start, r.lens_type, r.replacement, price_change_pct, m.lenses,
        m.month_start >= r.month_start AS later,
        CASE
            WHEN m.product_id = r.product_id THEN 'own'
            WHEN m.lens_type = r.lens_type AND m.replacement = r.replacement THEN 'peer'
            ELSE 'control'
        END AS part
    FROM rises r
    JOIN monthly m ON m.month_start BETWEEN r.month_start - INTERVAL 3 MONTH AND r.month_start + INTERVAL 2 MONTH
),
summed AS (
    SELECT
        product_id, month_start, lens_type, replacement, price_change_pct,
        sum(if(part = 'own' AND NOT later, lenses, 0))::BIGINT AS own_before,
        sum(if(part = 'own' AND later, lenses, 0))::BIGINT AS own_after,
        sum(if(part = 'peer' AND NOT later, lenses, 0))::BIGINT AS peer_before,
        sum(if(part = 'peer' AND later, lenses, 0))::BIGINT AS peer_after,
        sum(if(part = 'control' AND NOT later, lenses, 0))::BIGINT AS control_before,
        sum(if(part = 'control' AND later, lenses, 0))::BIGINT AS control_after
    FROM around
    GROUP BY ALL
)
SELECT
    *,
    control_after::HUGEINT * own_before / nullif(control_before, 0) - own_after AS lost_lenses,
    peer_after - control_after::HUGEINT * peer_before / nullif(control_before, 0) AS gained_lenses,
    if(control_before = 0, NULL, greatest(least(lost_lenses, gained_lenses), 0)) AS moved_lenses,
    count(*) OVER (PARTITION BY lens_type, replacement, month_start) - 1 AS peers_raised
FROM summed
