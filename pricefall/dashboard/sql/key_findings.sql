WITH sales AS (
    SELECT *, year(transaction_date)::INT AS year, month(transaction_date) >= 7 AS late FROM fact_transactions
),
won AS (
    SELECT year, promo_id, rebate_amount
    FROM sales
    JOIN dim_promotions
        ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
    QUALIFY priority = min(priority) OVER (PARTITION BY transaction_id)
),
rivals AS (
    SELECT lens_type, replacement, nullif(avg(est_wholesale_price), 0) AS rival FROM dim_competitors GROUP BY 1, 2
),
candidates (year, kind, subject, value) AS (
    SELECT
        year, 'price_rise', family,
        100 * (sum(net_revenue) FILTER (late) / nullif(sum(total_lenses) FILTER (late), 0))
            / nullif(sum(net_revenue) FILTER (NOT late) / nullif(sum(total_lenses) FILTER (NOT late), 0), 0) - 100
    FROM sales
    GROUP BY year, family
    UNION ALL
    SELECT year, 'lowest_roi', rebate_promo_id, sum(net_revenue) / sum(rebate_amount)
    FROM sales
    WHERE rebate_amount > 0
    GROUP BY year, rebate_promo_id
    UNION ALL
    SELECT
        year, 'top_share', distributor_name,
        100 * sum(net_revenue) / nullif(sum(sum(net_revenue)) OVER (PARTITION BY year), 0)
    FROM sales
    GROUP BY year, distributor_name
    UNION ALL
    SELECT year, 'lowest_redemption', promo_id, 100 * avg((rebate_amount > 0)::INT) FROM won GROUP BY year, promo_id
    UNION ALL
    SELECT year, 'widest_gap', product_name, 100 - 100 * avg(net_price_per_lens) / rival
    FROM sales
    JOIN rivals USING (lens_type, replacement)
    GROUP BY year, product_name, lens_type, replacement, rival
)
SELECT *
FROM candidates
WHERE subject IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY year, kind ORDER BY if(kind LIKE 'lowest%', value, -value)::DECIMAL(38, 10), subject
) = 1
