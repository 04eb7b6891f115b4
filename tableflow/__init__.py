"""tableflow: batch ETL and relational operators for PySpark.

Every operator is a plain function from DataFrames to a DataFrame, so jobs
compose with ``DataFrame.transform`` and stay inside Catalyst's optimizer.
Sources, sinks, keys and predicates are arguments; nothing is collected to
the driver and no operator changes the caller's session settings.

Packages:

* ``tableflow.sources``   - file, JDBC and remote-store readers.
* ``tableflow.sinks``     - file, JDBC, keyed-store and row-delivery writers.
* ``tableflow.operators`` - projections, filters, joins, set operations,
  aggregates, windows, sorts and table layout.
* ``tableflow.functions`` - column expressions and caller-supplied mappings.
* ``tableflow.plans``     - the HR and retail-sales jobs built from the above.
* ``tableflow.streaming`` - the same jobs as restartable Structured Streaming
  queries.
* ``tableflow.cli``       - ``python -m tableflow JOB --warehouse ... --out ...``.
"""

__version__ = "0.1.0"
