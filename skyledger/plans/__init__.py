"""Named queries. Each takes a SparkSession and a data directory, runs one job and returns the result.

The data directory is read-only and contains the datasets defined in ``skyledger.sources.datasets``.
Queries that write tables use a new scratch directory. If a query can be expressed in SQL, its reference
SQL is stored alongside it as ``<name>.sql``; see ``skyledger.plans.catalogue``.
"""
