"""Batch jobs. Each takes a session and the folder of input tables.

Every job returns its result as a DataFrame; ``write_*`` helpers persist
results and their quarantines to new folders and refuse to write over an
existing path.
"""
