SELECT location, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs, CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation
FROM (SELECT location, CAST(value AS DOUBLE) AS x, CAST(txn_count AS DOUBLE) AS y FROM typed_ledger)
GROUP BY location
