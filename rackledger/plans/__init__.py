"""Batch jobs, organized by domain.

Each module contains plain DataFrame transformations and the jobs that connect them to the landing zone and warehouse.
"""
