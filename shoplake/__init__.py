"""shoplake: a retail lakehouse on Spark.

Landing extracts of a shop database, a supply database and a review feed are
exposed as typed bronze tables, folded into quality-flagged and type-2
history silver tables, and aggregated into gold marts and analytics reports.
Every job is a DataFrame function; I/O stays at the edges.
"""

__all__ = ["session", "specs"]
