"""Analytical reports over the log, the reconciled events and the feed."""
