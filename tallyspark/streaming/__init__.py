"""Streaming jobs: reports kept current while records arrive as files.

Each job reads a feed with Structured Streaming (declared schema, progress in a checkpoint) and
keeps the per-key state it needs in Spark's state store.
"""
