WITH sales AS (
    SELECT DISTINCT * FROM fact_transactions WHERE total_lenses > 0 AND net_price_per_lens > 0
),
compared AS (
    SELECT
        s.transaction_id, s.transaction_date, product_id, s.distributor_id, s.total_lenses,
        s.net_price_per_lens AS price,
        count(*) AS peers,
        sum(p.net_price_per_lens) AS peer_sum,
        min(p.net_price_per_lens) AS lowest,
        first(p.transaction_id ORDER BY p.net_price_per_lens, p.transaction_date DESC, p.transaction_id) AS best_id
    FROM sales s JOIN sales p USING (product_id, distributor_tier)
    WHERE p.distributor_id <> s.distributor_id AND s.transaction_date - p.transaction_date BETWEEN 0 AND 30
    GROUP BY ALL
)
SELECT
    transaction_id, transaction_date, product_id, distributor_id,
    price::DOUBLE AS net_price_per_lens,
    peers AS peer_sales,
    peer_sum / peers AS peer_price,
    if(price * peers < peer_sum, 'below', 'above') AS side,
    total_lenses * (price - peer_price) AS excess_paid,
    lowest::DOUBLE AS best_price,
    best_id AS best_transaction_id
FROM compared
WHERE 100 * price * peers NOT BETWEEN 97 * peer_sum AND 103 * peer_sum
