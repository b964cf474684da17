"""Structured Streaming jobs that keep results current as rows arrive.

Each job reads a table folder as a file stream, keeps its progress (consumed
files and aggregation state) in a checkpoint folder, and writes its result to
a table. Started again after a stop, it resumes from the checkpoint: files
already consumed are not read again and new ones are added once.
"""
