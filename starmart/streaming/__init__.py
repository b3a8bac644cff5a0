"""Incrementally update tables from streams with late, duplicate or out-of-order records.

No watermark is set, so late records are never dropped. State is kept in the stored tables and
batch writes are idempotent, so a stream can be stopped and restarted at any time.
Each module provides a `start_...` function that accepts any streaming DataFrame, and a job that
processes all available files in a source folder and then stops.
"""
