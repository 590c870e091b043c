"""Retail fuel-price analytics on Spark.

The package turns landed JSON snapshot documents of fuel stations and prices into
keyed tables, keeps them current with idempotent upserts (batch and Structured
Streaming), and answers consumer and operator questions about prices by place
and time.  Every job is a plan of built-in DataFrame operators; Python only
builds plans, it never carries data rows.

Layout:

* ``sources``   - declared table schemas and the parser for landed documents
* ``functions`` - column expressions (time parsing, geography, address text)
* ``operators`` - reusable DataFrame-to-DataFrame building blocks
* ``plans``     - the jobs, each a function of ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming versions of the ingest and answer jobs
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
