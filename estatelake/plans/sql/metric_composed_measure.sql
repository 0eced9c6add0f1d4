SELECT office_id, CAST(sum(commission) AS BIGINT) AS total_commission,
       CAST(sum(settled_price) AS BIGINT) AS total_settled_price,
       CAST(sum(commission) AS DOUBLE) / NULLIF(sum(settled_price), 0) AS commission_share
FROM s_facts GROUP BY office_id
