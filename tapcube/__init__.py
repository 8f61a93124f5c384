"""tapcube: a Spark job library for daily fare-card reporting.

Bus and station taps are joined to the route each bus ran that day or the
corridor of each station, cleaned of repeats, and summarised per service day
into riders and revenue by card type, route and fare.  Results are stored in
day-partitioned tables, where any day can be replaced on its own, and exported
as dated CSV files.

Subpackages:

* ``functions`` - Column expressions (body-number normalisation, date parsing).
* ``sources``   - raw inputs, staging, the day-partitioned warehouse, JDBC and
  CSV export.
* ``operators`` - the unified tap table, the three reports and data-quality
  queries.
* ``plans``     - the jobs: daily run, reprocessing, backfill, staging load.
* ``streaming`` - the same tables kept current from tap streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schemas"]
