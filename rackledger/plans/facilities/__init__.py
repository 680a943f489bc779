"""Data center facility pipelines: registered assets, server hardware, network devices and PDUs."""
