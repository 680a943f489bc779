"""Metrics for partitioned servers, as reported by the Hardware Management Console (HMC).

A server is divided into logical partitions (LPARs), whose I/O goes through virtual I/O servers (VIOS).
"""
