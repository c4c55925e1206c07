"""Readers and writers: document folders, the month-partitioned replica, the marts."""
