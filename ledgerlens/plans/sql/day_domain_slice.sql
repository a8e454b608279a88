SELECT txn_date, domain, avg(value) AS avg_transaction_value
FROM typed_ledger
WHERE txn_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-03'
  AND domain IN ('BROKERAGE', 'HEALTHCARE')
GROUP BY txn_date, domain
ORDER BY txn_date, domain
