"""Continuous forms of the jobs, on Structured Streaming.

Every job takes a streaming DataFrame (a landing folder, a topic) and writes
to sinks under a work folder with its own checkpoint, so a stopped job
resumes where it left off. Sinks are either exactly-once file sinks or
``foreachBatch`` writers keyed by batch id, which a replayed batch
overwrites with the same content.
"""
