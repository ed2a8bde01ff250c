"""Multi-step jobs over the estate, and one entry point of ``(spark, root)`` per query."""
