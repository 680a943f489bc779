"""Hyperconverged clusters: host, VM and cluster usage, and data protection snapshots."""
