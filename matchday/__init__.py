"""matchday: data-quality audit and attendance attribution for club ticketing estates.

The package is a set of functions from Spark DataFrames to Spark DataFrames:

* ``matchday.sources``    typed loading, constraint checks and writing of the estate tables
* ``matchday.functions``  column expressions: datetime cleaning, label mapping, rates, hash draws
* ``matchday.operators``  audits, cleaning, scan resolution, segment analysis, defect injection
* ``matchday.plans``      multi-step jobs that write layers and reports, and the per-query entry points
* ``matchday.streaming``  Structured Streaming versions of the resolution and audit jobs

Everything stays lazy until a job writes or a caller runs an action.
"""

__version__ = "0.1.0"
