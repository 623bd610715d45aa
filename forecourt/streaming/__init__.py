"""Streaming versions of the refresh and quoting jobs, reading Parquet files from a landing directory.

Pages and requests are processed however late they arrive, so there is no watermark to expire state.
State is therefore stored in batch logs, which are append-only Parquet tables, instead of in
executor memory. Each micro-batch reads only its own keys and writes only its changes. Every write is
tagged with the batch ID, so replaying a batch is idempotent.
"""
