"""Structured Streaming jobs.

Each job processes all available input and returns a snapshot of its output table; with ``follow`` it keeps running
instead. Checkpoints are stored in the output directory, so rerunning a job with the same directory resumes where it
stopped.
"""
