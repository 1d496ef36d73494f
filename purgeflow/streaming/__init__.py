"""The purge applied to data that keeps arriving, with Structured Streaming.

Every query here uses a file source with a declared schema, a checkpoint under
the run folder and an exactly-once sink, so a stopped query started again with
the same folders neither loses nor repeats rows.
"""
