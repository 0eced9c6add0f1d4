SELECT office_id, CAST(date_trunc('month', inquiry_date) AS DATE) AS inquiry_month,
       CAST(count(*) FILTER (WHERE funnel_stage = '内見') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE funnel_stage IN ('反響', '内見', '申込', '成約', '失注')), 0) AS rate_kakyou_to_naiken,
       CAST(count(*) FILTER (WHERE funnel_stage = '申込') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE funnel_stage = '内見'), 0) AS rate_naiken_to_moushikomi,
       CAST(count(*) FILTER (WHERE funnel_stage = '成約') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE funnel_stage = '申込'), 0) AS rate_moushikomi_to_seiyaku
FROM s_inquiries GROUP BY ALL
