WITH t AS (
  SELECT municipality_code, trade_type,
         CASE regexp_extract(period, '(昭和|平成|令和)', 1) WHEN '昭和' THEN 1925 WHEN '平成' THEN 1988 WHEN '令和' THEN 2018 END
           + CASE WHEN regexp_extract(period, '(?:昭和|平成|令和)(元|[0-9]+)年', 1) = '元' THEN 1
                  ELSE TRY_CAST(NULLIF(regexp_extract(period, '(?:昭和|平成|令和)(元|[0-9]+)年', 1), '') AS INT) END AS period_year,
         TRY_CAST(NULLIF(regexp_extract(period, '第([1-4])四半期', 1), '') AS INT) AS period_quarter,
         TRY_CAST(NULLIF(replace(trade_price, ',', ''), '') AS BIGINT) AS price
  FROM trade_records),
g AS (SELECT municipality_code, trade_type, period_year, period_quarter, count(*) AS n_trades, avg(price) AS avg_price
      FROM t WHERE price IS NOT NULL GROUP BY ALL)
SELECT *, 100.0 * avg_price / first_value(avg_price) OVER (PARTITION BY municipality_code, trade_type
          ORDER BY period_year NULLS LAST, period_quarter NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS price_index
FROM g
