WITH banded AS (
    SELECT *, len([edge FOR edge IN [0.10, 0.13, 0.15, 0.18] IF discount_pct < edge]) AS edges_above
    FROM fact_transactions
)
SELECT
    ['< 10%', '10-13%', '13-15%', '15-18%', '18%+'][5 - edges_above] AS discount_band,
    count(*) AS txn_count,
    round((100 * count(*) / (SELECT count(*) FROM banded))::DECIMAL(38, 10), 1)::DOUBLE AS pct_of_total,
    round(sum(net_revenue))::DOUBLE AS net_revenue,
    round((100 * avg(margin_pct))::DECIMAL(38, 10), 1)::DOUBLE AS avg_margin_pct
FROM banded
GROUP BY 1
ORDER BY 1
