SELECT
    product_id,
    year(transaction_date)::INT AS year,
    month(transaction_date)::INT AS month,
    count(*) AS orders,
    sum(quantity_boxes)::BIGINT AS boxes,
    count(*) FILTER (revision > 1) AS revised_orders
FROM (SELECT DISTINCT ON (transaction_id) * FROM order_lines ORDER BY revision DESC)
WHERE quantity_boxes > 0
GROUP BY 1, 2, 3
