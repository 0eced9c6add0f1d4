SELECT contract_id, office_id, property_id, contract_date, contract_month, settled_price, listing_price,
       discount_amount, commission, property_type, area_code, hazard_type
FROM s_facts
