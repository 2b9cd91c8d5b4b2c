WITH sales AS (
    SELECT *, year(transaction_date)::INT AS year FROM fact_transactions
),
rivals AS (
    SELECT lens_type, replacement, sum(est_wholesale_price) AS rival_prices, count(est_wholesale_price) AS rivals
    FROM dim_competitors
    GROUP BY ALL
),
families AS (
    SELECT year, family, avg(list_price_per_lens) AS list_price
    FROM sales
    SEMI JOIN dim_products USING (product_id)
    GROUP BY ALL
)
SELECT
    year,
    (row_number() OVER (PARTITION BY year ORDER BY sum(net_revenue) DESC, family, lens_type, replacement))::INT
        AS position,
    concat_ws(' ', family, nullif(lens_type, 'Sphere')) AS label,
    lens_type, replacement,
    round((list_price)::DECIMAL(38, 10), 2)::DOUBLE AS family_list_price,
    round((avg(net_price_per_lens))::DECIMAL(38, 10), 2)::DOUBLE AS net_price,
    round((100 * avg(discount_pct))::DECIMAL(38, 10), 1)::DOUBLE AS discount_pct,
    round((100 * avg(margin_pct))::DECIMAL(38, 10), 1)::DOUBLE AS margin_pct,
    round((rival_prices / rivals)::DECIMAL(38, 10), 2)::DOUBLE AS competitor_price,
    trunc(sum(net_revenue))::BIGINT AS revenue,
    if(sum(net_price_per_lens) * rivals < 0.97 * rival_prices * count(*), 'g', 'p') AS position_code
FROM sales
LEFT JOIN rivals USING (lens_type, replacement)
LEFT JOIN families USING (year, family)
GROUP BY year, family, lens_type, replacement, rival_prices, rivals, list_price
QUALIFY position <= 10
