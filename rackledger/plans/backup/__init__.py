"""Batch jobs for NetBackup (jobs and disk pools) and Veeam (sessions, repositories and proxies)."""
