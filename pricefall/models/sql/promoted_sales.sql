SELECT transaction_id, arg_min(promo_id, priority) AS promo_id, rebate_amount > 0 AS redeemed
FROM fact_transactions
JOIN dim_promotions ON list_contains(eligible_families, family) AND transaction_date BETWEEN start_date AND end_date
WHERE year(transaction_date) >= 2025
GROUP BY 1, 3
