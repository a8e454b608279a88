"""Analytics for bank transaction ledgers on Spark.

Raw ledger lines are typed (:mod:`ledgerlens.operators.typing`), profiled
(:mod:`ledgerlens.operators.profile`), cleaned and checked
(:mod:`ledgerlens.operators.labels`, :mod:`ledgerlens.operators.quality`) and
reported (:mod:`ledgerlens.operators.reports` and the chart tables in
:mod:`ledgerlens.operators.series` and
:mod:`ledgerlens.operators.distributions`).  :mod:`ledgerlens.plans` holds the
ready-made jobs that read a data folder, :mod:`ledgerlens.streaming` keeps
reports current as upload files land, and ``python -m ledgerlens`` runs a job
by name.
"""
