"""shoplake: an e-commerce event warehouse built on Spark DataFrames.

The library turns raw shop event logs and a product catalogue into one clean,
enriched event table, and answers analytic and data-quality questions over it.

Layout:
  functions/  column expressions (UUID canonical form, table-name patterns, CSV text)
  sources/    reading the raw tables, the landed CSV lines, and the table warehouse
  operators/  reusable DataFrame -> DataFrame steps (repeat removal, item choice, enrichment)
  plans/      whole jobs and reports built from the operators
  streaming/  Structured Streaming versions of the load and repeat-removal jobs
"""

__all__ = ["schemas", "session"]
