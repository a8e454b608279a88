WITH t AS (
  SELECT domain, count(*) AS lines FROM ledger_rows GROUP BY domain
), c AS (
  SELECT domain, CASE WHEN trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '' THEN upper(trim(domain, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) END AS clean_domain, lines FROM t
)
SELECT c.domain, c.clean_domain,
       coalesce(c.clean_domain IN (SELECT domain FROM domain_codes), FALSE) AS known,
       c.lines
FROM c
