"""Structured Streaming jobs: continuous ingest, intake, alerts and totals.

Every stream keeps its progress in a checkpoint folder and writes through
exactly-once sinks (the file sink's commit log, or idempotent per-batch
folders in ``foreachBatch``), so a stop and restart neither loses nor
repeats output.
"""
