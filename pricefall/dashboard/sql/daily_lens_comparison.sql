WITH sold AS (
    SELECT
        year(transaction_date)::INT AS year, family, lens_type, replacement,
        sum(net_revenue) AS revenue, avg(net_price_per_lens) AS price
    FROM fact_transactions
    GROUP BY 1, 2, 3, 4
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, family, lens_type, replacement) AS place
    FROM sold
)
SELECT
    year, family, lens_type,
    round((price)::DECIMAL(38, 10), 2)::DOUBLE AS net_price,
    round((avg(est_wholesale_price))::DECIMAL(38, 10), 2)::DOUBLE AS competitor_price,
    count(est_wholesale_price) AS competitor_count,
    place <= 10 AS on_dashboard
FROM ranked
JOIN dim_competitors USING (lens_type, replacement)
WHERE replacement = 'Daily'
GROUP BY year, family, lens_type, price, place
HAVING competitor_price != 0
