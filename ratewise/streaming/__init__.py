"""Incremental forms of routing, delivery collection and hourly coverage.

Each job reads its source as a Structured Streaming file source, keeps its
progress in a checkpoint folder and writes through the exactly-once file
sink, so a stopped job resumes where it left off without losing or repeating
rows. ``trigger(availableNow=True)`` processes what has arrived and stops,
which suits scheduled runs; a long-running deployment can use a processing
time trigger instead.
"""
