"""paperlane: back-office document analytics on Apache Spark.

Reads folders (or tables) of invoices, claims, inspections and contracts,
classifies and routes them by policy, extracts typed tables, audits them with
date and money rules, masks personal data, tracks findings as cases and
answers questions with reports or cited pages.  Every operator is a function
from DataFrames to DataFrames built from Spark SQL expressions, so Catalyst
plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
