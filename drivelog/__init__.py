"""drivelog: analytics over autonomous-driving recordings, built on Spark DataFrames.

A recording is an ordered series of frames; each frame is a snapshot of the car, the traffic
signal in view and the objects perceived around it. The package finds the stretches in which a
traffic signal was in view, tracks when each object was first and last seen, summarises and ranks
recordings by those encounters, serves ranges of frames for playback, and keeps a partitioned frame
store and a summaries table up to date, in batch or as a stream.

Layout:

- ``functions``: column expressions (time formatting, signal flag, strict integer parsing).
- ``operators``: DataFrame-to-DataFrame steps (current frames, detections, tracks, signal runs,
  summaries, range joins, ordinals).
- ``sources``: table readers, landing-file parsing, the frame store and the JSON export.
- ``plans``: named jobs taking ``(spark, tables_dir)`` that read the tables and compose operators.
- ``streaming``: Structured Streaming versions of the jobs that keep results current.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "schema", "session"]
