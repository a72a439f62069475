"""Default parameters for the built-in queries. Callers can override them."""

from datetime import datetime

# Reference timestamp used as the current time by the live page, baselines and trends.
AS_OF = datetime(2021, 3, 10, 18, 0)

# Number of batches a stored feed is split into when it is appended or replayed as a stream.
NUM_BATCHES = 3
