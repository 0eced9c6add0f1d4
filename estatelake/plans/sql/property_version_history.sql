WITH one AS (
  SELECT property_id, updated_at, listing_price, assessment_price, TRIMU(status) AS status FROM properties
  QUALIFY row_number() OVER (PARTITION BY property_id, updated_at
    ORDER BY listing_price DESC NULLS LAST, assessment_price DESC NULLS LAST, TRIMU(status) DESC NULLS LAST) = 1)
SELECT property_id, row_number() OVER w AS version_no, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, status,
       listing_price, listing_price - lag(listing_price) OVER w AS price_change
FROM one WINDOW w AS (PARTITION BY property_id ORDER BY updated_at)
