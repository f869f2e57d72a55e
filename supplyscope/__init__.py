"""Procurement and supplier analytics on PySpark.

The library loads supplier, department, contract, purchase-order line and
goods-receipt exports, deduplicates and types them, and builds reports on late
deliveries, reject rates and spend inside and outside contracts.  Every job is
a function from DataFrames to a DataFrame, expressed with built-in Spark
operators so Catalyst and adaptive execution plan it for any data size.

Layout:

* ``functions``  column expressions: text cleaning, strict casts, exact ratios
* ``operators``  reusable relational steps: deduplication, lookups, prefix sums
* ``sources``    staging specs, CSV load and export, a run-safe table store
* ``plans``      cleansed tables, marts, reports, incremental loads, models,
                 the end-to-end refresh and the synthetic data generator
* ``streaming``  Structured Streaming versions of the receipt-driven reports
"""

__version__ = "0.1.0"
