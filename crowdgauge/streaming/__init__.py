"""Structured Streaming jobs over landed readings and snapshots.

Each `stream_*` function takes a stream and a folder for its tables and checkpoint, and returns the
started query. If no trigger interval (`every`) is set, the query processes all available data and
stops; restarting it on the same folder resumes from the checkpoint.

Rows can arrive weeks late and must still be included. Spark's state store would have to retain
every time slot indefinitely, so it holds only fixed-size state per place, and the rest is persisted
in tables. Tables that grow over time are layered (merge-on-read), so a micro-batch only appends
files. Each micro-batch is written as one atomic commit, so readers never see a partial batch and
replayed batches are skipped.
"""
