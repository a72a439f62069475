"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only the specified columns, so extra columns never cause name collisions.
Intermediate tables are written under `spark.checkpoint.dir`. All randomness is derived from row
hashes, so task retries are deterministic.
"""

from crowdgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)
