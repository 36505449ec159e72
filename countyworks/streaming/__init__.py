"""Streaming jobs that checkpoint to the warehouse and resume from the checkpoint on restart.

By default, a job processes the data that has arrived since its last run and returns its table. Given an
``interval`` such as ``"30 seconds"``, it keeps running and polls for new data at that trigger interval.
"""
