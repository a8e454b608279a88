WITH forms AS (
  SELECT DISTINCT city_id, city, lower(trim(nfc_normalize(label), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS form
  FROM (
    SELECT city_id, city, city AS label FROM city_directory
    UNION ALL
    SELECT city_id, city, unnest(aliases) AS label FROM city_directory
  ) WHERE label IS NOT NULL
), texts AS (
  SELECT DISTINCT location FROM ledger_rows WHERE location IS NOT NULL
), mapped AS (
  SELECT t.location,
         CASE WHEN count(DISTINCT f.city_id) = 1 THEN min(f.city_id) END AS city_id,
         CASE WHEN count(DISTINCT f.city_id) = 1 THEN min(f.city) END AS city
  FROM texts t LEFT JOIN forms f ON lower(trim(nfc_normalize(t.location), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = f.form
  GROUP BY t.location
), days AS (
  SELECT m.city_id, m.city, l.txn_date, sum(l.txn_count) AS day_total
  FROM typed_ledger l JOIN mapped m ON l.location = m.location
  WHERE m.city_id IS NOT NULL AND l.txn_date IS NOT NULL AND l.txn_count IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT city_id, city, CAST(isodow(txn_date) AS INTEGER) AS weekday,
       count(*) AS active_days, avg(day_total) AS avg_daily_transactions
FROM days GROUP BY 1, 2, 3
