"""shelfwise: open-access book usage analytics on Spark.

The library turns a publisher's catalogue (flattened ONIX records), DOI metadata
and monthly usage reports from several platforms into per-book, per-work and
per-month tables. Every step takes and returns Spark DataFrames built from
built-in column functions, so Catalyst and adaptive query execution plan the
work and it scales with the cluster.

Sub-packages:

* ``functions``  - column expressions (ISBN checks, month ends, text splits).
* ``sources``    - readers, loaders and file ingests of partner reports.
* ``operators``  - catalogue conditioning, work grouping, partner metrics,
                   the book table, exports and quality checks.
* ``streaming``  - running usage totals over arriving report rows.
* ``plans``      - end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
