"""strata: a layered order warehouse on Apache Spark.

Raw landing deliveries are upserted by key into bronze tables, cleaned and
looked up into silver tables, and aggregated into gold marts and dashboard
views.  The same transformations serve the daily batch job and the
incremental (Structured Streaming) job.
"""

__all__ = ["specs"]
