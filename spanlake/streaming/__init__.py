"""Structured Streaming jobs: file-by-file Bronze ingest, current state and a live report.

Every job keeps its progress in a checkpoint folder of its own, so it can be stopped and
restarted at any point without losing or repeating input.
"""
