"""Structured Streaming jobs that incrementally process new files in the input tables.

Each job stores its checkpoint alongside its results in ``output_dir``. When restarted with the same
directory after a clean shutdown or a crash, it resumes from the checkpoint with exactly-once semantics.
"""
