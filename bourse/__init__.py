"""bourse: daily equity-market analytics on Apache Spark.

The library turns a landing zone of provider feeds (price bars, company
profiles, income statements, the manifest of landed files and the ticker
watchlists) into typed raw tables, staging views, a company dimension and an
incremental price fact, guarded by data-quality checks.  Every operator is a
function over DataFrames built from Spark's own expressions, so Catalyst plans
and distributes the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
