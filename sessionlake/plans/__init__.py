"""End-to-end jobs (replication, mart refresh) and the named reports over a data folder."""
