"""Structured Streaming jobs.

Each job reads its input with a file source, keeps exactly-once state in its
checkpoint folder and writes through ``foreachBatch`` into a keyed table whose
every micro-batch lands in its own ``batch=N`` folder. A replayed batch (after
a failure between writing and committing) overwrites the same folder, so
restarts neither lose nor double count; the current value of a key is its row
from the latest batch.
"""
