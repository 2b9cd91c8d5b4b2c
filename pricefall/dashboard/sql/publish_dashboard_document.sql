WITH sales AS (
    SELECT * FROM fact_transactions WHERE year(transaction_date) = 2025
),
elements (section, position, label, value) AS (
    SELECT
        'quarterly', row_number() OVER (ORDER BY min(transaction_date)),
        'Q' || quarter(transaction_date), trunc(sum(net_revenue))::DOUBLE
    FROM sales
    GROUP BY 3
    UNION ALL
    SELECT
        'monthly', row_number() OVER (ORDER BY min(transaction_date)), strftime(transaction_date, '%b'),
        round((sum(net_revenue) / nullif(sum(total_lenses), 0))::DECIMAL(38, 10), 4)::DOUBLE
    FROM sales
    GROUP BY 3
    UNION ALL
    SELECT
        'products', row_number() OVER (ORDER BY sum(net_revenue) DESC, family, lens_type, replacement) AS place,
        concat_ws(' ', family, nullif(lens_type, 'Sphere')), trunc(sum(net_revenue))::DOUBLE
    FROM sales
    GROUP BY family, lens_type, replacement
    QUALIFY place <= 10
    UNION ALL
    SELECT
        'promos',
        row_number() OVER (
            ORDER BY (sum(gross_margin) / sum(rebate_amount))::DECIMAL(38, 10) DESC NULLS LAST, promo_name, promo_type
        ),
        promo_name, trunc(sum(rebate_amount))::DOUBLE
    FROM sales
    JOIN dim_promotions ON promo_id = rebate_promo_id
    WHERE rebate_amount > 0
    GROUP BY promo_name, promo_type
    UNION ALL
    SELECT
        'distributors', row_number() OVER (ORDER BY sum(net_revenue) DESC, distributor_name, distributor_tier),
        distributor_name,
        round((100 * sum(net_revenue) / nullif(sum(sum(net_revenue)) OVER (), 0))::DECIMAL(38, 10), 1)::DOUBLE
    FROM sales
    GROUP BY distributor_name, distributor_tier
)
SELECT section, position::INT AS position, label, value FROM elements
