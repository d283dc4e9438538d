"""Structured Streaming versions of the batch jobs.

Each call processes all available data and stops; calling it again with the same output directory
resumes from the stream's checkpoint. If ``spark.rxsettle.streamInterval`` is set, the query keeps
running and triggers at that interval. Late-arriving rows are never dropped.
"""
