"""shoplens: clickstream analytics for an online shop, built on Spark.

The package turns a shop's page-view log into routed page tables (product
clicks, searches, basket, checkout and completed orders), hourly item
rankings, sliding-window visitor-by-item click matrices and a set of
reports over them.  Every operator is a plain ``DataFrame -> DataFrame``
function, so the same code serves batch backfills over parquet or JDBC
history and Structured Streaming jobs over a message log.

Layout:

* ``functions``  column expressions (URL fields, routing rules, time, JSON)
* ``sources``    message decoding, history extraction, message encoding
* ``operators``  routing, ranking, matrix and report operators
* ``streaming``  long-running jobs with watermarks and checkpoints
* ``plans``      named queries that wire tables to operators
"""

from shoplens.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
