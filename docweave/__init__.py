"""docweave: reshape data between flat tables and nested documents on Spark.

Two directions are covered:

* tables to documents: load delimited exports into typed DataFrames, set
  malformed lines aside, and nest related tables into documents
  (:mod:`docweave.plans.bank`);
* documents to tables: decode and validate a document collection and split
  it into flat, keyed tables (:mod:`docweave.plans.insurance`).

Everything is expressed with Spark DataFrame built-ins so that Catalyst plans
the work and no row passes through a Python worker.
"""

__version__ = "0.1.0"
