SELECT c.customer_id, CAST(row_number() OVER (PARTITION BY c.customer_id ORDER BY p.listing_price DESC, p.property_id) AS INT) AS match_rank,
       p.property_id, p.listing_price
FROM s_customers c JOIN s_properties p ON p.area_code = c.home_area AND p.listing_price <= c.budget_max
WHERE p.status = '売出中' AND (coalesce(c.wanted_type, 'どちらでも') = 'どちらでも' OR p.property_type = c.wanted_type)
  AND NOT EXISTS (SELECT 1 FROM inquiries i WHERE i.customer_id = c.customer_id AND i.property_id = p.property_id)
QUALIFY match_rank <= 5
