"""Virtualization jobs for vCenters and their datacenters, clusters, hosts and VMs.

A *poll* is a snapshot of one vCenter at one ``collection_timestamp``; host rows, VM rows and counter series from the
same poll share that timestamp. A managed object id (*moid*) is unique only within its vCenter.
"""
