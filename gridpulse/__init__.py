"""gridpulse: building-sensor telemetry and taxi-trip analytics on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs as a batch job over stored tables or inside a
Structured Streaming query.  I/O lives in ``gridpulse.sources``; composite jobs in
``gridpulse.plans``; continuous jobs in ``gridpulse.streaming``.
"""

__version__ = "0.1.0"
