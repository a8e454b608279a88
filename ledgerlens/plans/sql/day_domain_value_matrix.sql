SELECT txn_date,
       avg(CASE WHEN domain = 'BROKERAGE' THEN value END) AS brokerage,
       avg(CASE WHEN domain = 'HEALTHCARE' THEN value END) AS healthcare
FROM typed_ledger
WHERE txn_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-03'
  AND domain IN ('BROKERAGE', 'HEALTHCARE')
  AND value IS NOT NULL
GROUP BY txn_date
