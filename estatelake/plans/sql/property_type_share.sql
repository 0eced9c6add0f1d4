SELECT property_type, count(*) AS n_contracts, count(*) / sum(count(*)) OVER () AS share FROM s_facts GROUP BY property_type
