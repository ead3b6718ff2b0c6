"""creditflow: credit-portfolio analytics as Spark DataFrame jobs.

The package turns raw tables of a lender's books (invoice-factoring operations,
instalment loans and their ledger, payments, bids, exchange rates, hand-kept
lists and bank ledger lines) into month-end portfolio panels, arrears,
provisions, write-offs, vintages, funding splits, investor loan tapes and
data-quality reports.  Every job is a function from DataFrames to a DataFrame,
so Catalyst plans the whole chain and nothing is collected on the driver.

Layout:

* ``sources``   -- reading the raw tables and writing results (Parquet, CSV,
  partitioned snapshots, catalog tables, tape bundles).
* ``functions`` -- column expressions: local dates and periods, text and id
  cleaning, amount/rate/date parsing, bands and finance formulas.
* ``operators`` -- reusable table operators: month spines, interval
  expansion, running totals at month-ends, keep-one-per-key, FX lookup,
  priority unions, upserts.
* ``plans``     -- the business jobs composed from the above.
* ``streaming`` -- incremental ingestion of ledger loads with Structured
  Streaming.
"""

__version__ = "0.1.0"
