"""End-to-end jobs: compaction, backfill, feed health and ingest replay."""
