"""Structured Streaming jobs that keep results current as frames, files and requests arrive.

Every job writes through ``foreachBatch`` into a folder per micro-batch (``batch=<id>``),
overwriting that folder if the batch is replayed, so a restart from the checkpoint neither loses
nor repeats work. Readers of the outputs take, per key, the version of the latest batch.
"""
