-- Typing rules for every ledger line: dates as year-month-day with an
-- optional time of day, integer amounts with fractions cut toward zero.
SELECT
  src_file,
  line_no,
  landed_at,
  typed_date AS txn_date,
  CAST(year(typed_date) AS INTEGER) AS year,
  CAST(month(typed_date) AS INTEGER) AS month,
  domain,
  location,
  CASE WHEN regexp_full_match(value_t, '[+-]?(\d+(\.\d*)?|\.\d+)')
       THEN TRY_CAST(regexp_replace(value_t, '^([+-]?)(\d*)(\.\d*)?$', '\10\2') AS BIGINT)
  END AS value,
  CASE WHEN regexp_full_match(count_t, '[+-]?(\d+(\.\d*)?|\.\d+)')
       THEN TRY_CAST(regexp_replace(count_t, '^([+-]?)(\d*)(\.\d*)?$', '\10\2') AS BIGINT)
  END AS txn_count,
  txn_date AS raw_txn_date,
  value AS raw_value,
  txn_count AS raw_txn_count
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(date_t, '\d{4}(-\d{1,2})?|\d{4}-\d{1,2}-\d{1,2}([ T]([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d{1,9})?)?)?')
         THEN TRY_CAST(
           regexp_extract(date_t, '^(\d{4})', 1) || '-' ||
           coalesce(nullif(regexp_extract(date_t, '^\d{4}-(\d{1,2})', 1), ''), '1') || '-' ||
           coalesce(nullif(regexp_extract(date_t, '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1')
           AS DATE)
    END AS typed_date
  FROM (
    SELECT *,
      trim(txn_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS date_t,
      trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS value_t,
      trim(txn_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS count_t
    FROM ledger_rows
  )
)
