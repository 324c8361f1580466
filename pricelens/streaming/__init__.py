"""Structured Streaming jobs that update stored tables incrementally.

Each call processes the data that has arrived since the previous call, using a checkpoint in its output folder, and
returns the stored table. All writes are idempotent, so a batch replayed after a crash is not applied twice.
There are no watermarks: late-arriving reports are always included.
"""
