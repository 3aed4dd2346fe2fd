"""Structured Streaming jobs over the live tweet feed and landing export files.

Every job keeps its progress in a checkpoint folder and writes its output
idempotently per micro-batch (keyed by the batch id), so a stopped or failed
job resumes where it left off without losing or double counting input.
"""
