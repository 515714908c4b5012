"""mercata: retail sales, promotion and campaign analytics on Spark.

Raw exports of a grocery retailer (ledger, promotions, campaigns, reviews,
service interactions, shipments, customers, suppliers, employees, inventory
and stores) are profiled, cleaned into typed tables, joined into three marts
and summarised into reports.  Every step is a DataFrame transformation, so
Catalyst plans it and the cluster executes it.

Layout:

* ``functions``  - Column expressions: parsing, rounding, dates, bands.
* ``operators``  - reusable DataFrame operators: period matching, filters,
  duplicates, size-checked broadcasts.
* ``sources``    - source specifications, raw readers, landed files, tables.
* ``plans``      - the jobs: cleaning, profiling, marts, analyses, reports.
* ``jobs``       - one entry point per report, taking ``(spark, root)``.
* ``streaming``  - incremental versions of the ledger jobs.
"""

__version__ = "0.1.0"
