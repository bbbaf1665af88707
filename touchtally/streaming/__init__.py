"""Structured Streaming jobs that update results incrementally as data arrives.

Each job module provides ``start``, which takes input streams and a job folder and returns the running
query, plus functions to read the job's output. The folder holds the results and the checkpoint, so
restarting with the same folder resumes the job. Without an ``interval``, a job processes all available
input and stops; with one, such as "5 minutes", it keeps running on a processing-time trigger.
"""
