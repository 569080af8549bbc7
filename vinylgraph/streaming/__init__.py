"""Structured Streaming jobs: release records and track lines as they land.

See ``releases`` (ingest, latest versions, canonical releases, arrivals per
hour) and ``tracks`` (incremental deduplication). Keyed tables are kept as
per-batch change logs with exactly-once commits (``keyed_log``).
"""
