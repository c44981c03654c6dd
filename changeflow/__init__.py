"""changeflow: analytics over database change feeds on Spark.

Decodes JSON change envelopes into typed tables and streams, computes
sliding-window and trailing sales totals with watermarks, daily summaries,
table mirrors and change histories, and maintains keyed logs.
"""

__version__ = "0.1.0"
