WITH t AS (
  SELECT *, regexp_extract(period, '(昭和|平成|令和)', 1) AS pera, regexp_extract(period, '(?:昭和|平成|令和)(元|[0-9]+)年', 1) AS pnum,
         regexp_extract(building_year, '(昭和|平成|令和)', 1) AS bera, regexp_extract(building_year, '(?:昭和|平成|令和)(元|[0-9]+)年', 1) AS bnum
  FROM trade_records)
SELECT CAST(regexp_extract(file_name, '([0-9]{4})_Q([1-4])_([0-9]{2})', 1) AS INT) AS file_year,
       CAST(regexp_extract(file_name, '([0-9]{4})_Q([1-4])_([0-9]{2})', 2) AS INT) AS file_quarter,
       NULLIF(regexp_extract(file_name, '([0-9]{4})_Q([1-4])_([0-9]{2})', 3), '') AS pref_code,
       trade_type,
       CASE pera WHEN '昭和' THEN 1925 WHEN '平成' THEN 1988 WHEN '令和' THEN 2018 END
         + CASE WHEN pnum = '元' THEN 1 ELSE TRY_CAST(NULLIF(pnum, '') AS INT) END AS period_year,
       TRY_CAST(NULLIF(regexp_extract(period, '第([1-4])四半期', 1), '') AS INT) AS period_quarter,
       TRY_CAST(NULLIF(replace(trade_price, ',', ''), '') AS BIGINT) AS trade_price,
       prefecture, municipality, municipality_code, NULLIF(district_name, '') AS district_name,
       TRY_CAST(NULLIF(regexp_extract(area, '([0-9]+)', 1), '') AS INT) AS area_sqm,
       contains(area, '以上') AS area_capped,
       CASE bera WHEN '昭和' THEN 1925 WHEN '平成' THEN 1988 WHEN '令和' THEN 2018 END
         + CASE WHEN bnum = '元' THEN 1 ELSE TRY_CAST(NULLIF(bnum, '') AS INT) END AS building_year,
       NULLIF(floor_plan, '') AS floor_plan
FROM t
