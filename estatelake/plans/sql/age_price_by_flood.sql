SELECT CAST(year(f.contract_date) - p.built_year AS INT) AS building_age, f.flood_depth_class IS NOT NULL AS flooded,
       count(*) AS n_contracts, avg(f.settled_price) AS avg_settled_price
FROM s_facts f JOIN s_properties p ON f.property_id = p.property_id GROUP BY ALL
