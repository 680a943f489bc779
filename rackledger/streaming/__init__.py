"""Structured Streaming jobs.

Each job ingests files from the landing area in arrival order and checkpoints its progress in the warehouse. By default
it processes the available files and exits; with ``poll_interval`` it runs continuously. A job can be stopped at any
point and restarted without losing or duplicating data.
"""
