"""bazaar: a Spark-native medallion pipeline and analytics library for online-shop data.

Raw exports of accounts, catalog items, visits, clickstream events, order lines and
reviews are loaded into typed Bronze tables, audited, cleansed into Silver tables and
joined into a Gold table at interaction grain that is reconciled with its source.
Revenue, customer, funnel, inventory and review metrics are DataFrame functions over
those tables.

Layout:

* ``bazaar.schemas``    the six table specifications
* ``bazaar.functions``  column expressions (ids, text, flags, dates, bands)
* ``bazaar.sources``    raw readers, CSV ingestion, versioned table storage, Bronze loads
* ``bazaar.operators``  reusable DataFrame operators (dedup, accounts, salted top-k, graphs)
* ``bazaar.plans``      the jobs: audits, Silver, Gold, reconciliation, metrics, models
* ``bazaar.streaming``  Structured Streaming versions of the clickstream and order jobs
"""

__version__ = "0.1.0"
