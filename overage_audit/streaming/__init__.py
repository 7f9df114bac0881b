"""Structured Streaming jobs: the change feed as a stream, and export files
loaded as they land. Each keeps its progress in a checkpoint under
``spark.checkpoint.dir`` and commits its outputs per micro-batch so that a
restart never applies a change or a file twice."""
