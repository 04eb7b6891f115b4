"""The HR and retail-sales jobs.

Each job comes in two layers: a function over DataFrames that holds the
logic, and a runner taking ``(spark, warehouse)`` - a folder with one Parquet
directory per table - that reads the tables, runs the logic and performs the
job's writes.  Runners that write pick a fresh folder under the session's
shared checkpoint folder unless given one.
"""
