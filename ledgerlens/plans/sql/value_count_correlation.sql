SELECT count(*) AS rows, CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation
FROM (SELECT CAST(coalesce(value, 0) AS DOUBLE) AS x, CAST(coalesce(txn_count, 0) AS DOUBLE) AS y FROM typed_ledger)
