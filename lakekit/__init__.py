"""lakekit: lakehouse data jobs written as Spark DataFrame operators.

The package is organised by what a data team touches:

* ``lakekit.sources``   - reading tables, file ingestion, stored tables, table history
* ``lakekit.functions`` - column expressions (pure ``Column -> Column`` helpers)
* ``lakekit.operators`` - ``DataFrame -> DataFrame`` building blocks: checks,
  statistics, sampling, model calls, vector search, regression
* ``lakekit.plans``     - end-to-end jobs: trip analytics, storefront funnels,
  product matching, filings, the support knowledge base, data products
* ``lakekit.streaming`` - the same jobs kept current from streams of file drops

Every job is lazy until it has to store a table; everything heavy runs inside
Spark (Catalyst plans, shuffles and windows), and only small reports, log
entries and model coefficients ever reach the driver.
"""

__version__ = "0.1.0"
