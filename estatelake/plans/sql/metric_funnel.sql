SELECT i.office_id, CAST(date_trunc('month', i.inquiry_date) AS DATE) AS inquiry_month, i.visit_kind, p.property_type,
       count(*) AS n_total,
       count(*) FILTER (WHERE funnel_stage = '反響') AS n_kakyou,
       count(*) FILTER (WHERE funnel_stage = '内見') AS n_naiken,
       count(*) FILTER (WHERE funnel_stage = '申込') AS n_moushikomi,
       count(*) FILTER (WHERE funnel_stage = '成約') AS n_seiyaku,
       count(*) FILTER (WHERE funnel_stage = '失注') AS n_shitsuchu,
       CAST(count(*) FILTER (WHERE funnel_stage = '内見') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE funnel_stage IN ('反響', '内見', '申込', '成約', '失注')), 0) AS rate_kakyou_to_naiken,
       CAST(count(*) FILTER (WHERE funnel_stage = '申込') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE funnel_stage = '内見'), 0) AS rate_naiken_to_moushikomi,
       CAST(count(*) FILTER (WHERE funnel_stage = '成約') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE funnel_stage = '申込'), 0) AS rate_moushikomi_to_seiyaku
FROM s_inquiries i LEFT JOIN s_properties p ON i.property_id = p.property_id
GROUP BY ALL
