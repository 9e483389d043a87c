"""Structured Streaming jobs.

Each job is a class that stores its tables and checkpoint in one folder. `start` resumes from the
checkpoint and returns the running query; `read` returns the current result. Results do not depend
on arrival order, batch sizes, duplicate deliveries or restarts.
"""
