"""tidelog: game-telemetry feeds to analysis-ready tables on Spark.

Layers, from the bottom up:

* ``tidelog.schema`` - the event specification shared by every job.
* ``tidelog.functions`` - column expressions: lenient casts, envelope parsing, UTC time.
* ``tidelog.operators`` - DataFrame-to-DataFrame steps: admission, reconciliation,
  layout, feed batches, feed health.
* ``tidelog.sources`` - input tables, the arrival-time log folders.
* ``tidelog.plans`` - end-to-end batch jobs: compaction, backfill, feed replay.
* ``tidelog.streaming`` - the Structured Streaming ingest.
* ``tidelog.reports`` - activity, audits and checks on written files.
* ``tidelog.jobs`` - one function per job over a folder of input tables.
"""

__version__ = "0.1.0"
