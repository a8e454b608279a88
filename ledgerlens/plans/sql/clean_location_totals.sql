WITH forms AS (
  SELECT DISTINCT city_id, city, lower(trim(nfc_normalize(label), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS form
  FROM (
    SELECT city_id, city, city AS label FROM city_directory
    UNION ALL
    SELECT city_id, city, unnest(aliases) AS label FROM city_directory
  ) WHERE label IS NOT NULL
), texts AS (
  SELECT location, count(*) AS lines FROM ledger_rows WHERE location IS NOT NULL GROUP BY location
), mapped AS (
  SELECT t.location, t.lines,
         CASE WHEN count(DISTINCT f.city_id) = 1 THEN min(f.city_id) END AS city_id,
         CASE WHEN count(DISTINCT f.city_id) = 1 THEN min(f.city) END AS city
  FROM texts t LEFT JOIN forms f ON lower(trim(nfc_normalize(t.location), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = f.form
  GROUP BY t.location, t.lines
)
SELECT m.city_id, m.city,
       CAST(sum(l.txn_count) AS BIGINT) AS total_transactions,
       CAST(sum(l.value) AS BIGINT) AS total_value,
       count(l.txn_count) AS number_of_transactions,
       count(*) AS lines
FROM typed_ledger l LEFT JOIN mapped m ON l.location = m.location
GROUP BY m.city_id, m.city
