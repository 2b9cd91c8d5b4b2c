SELECT
    term, distributor_id,
    count(*) AS txn_count,
    count(*) FILTER (starts_with(distributor_name, term)) AS prefix_count,
    count(DISTINCT distributor_name) AS spellings,
    sum(net_revenue)::DOUBLE AS net_revenue
FROM (SELECT *, unnest(['Wholesale', 'Optik &', 'Óptica', 'Gr']) AS term FROM fact_transactions)
WHERE contains(distributor_name, term)
GROUP BY 1, 2
