"""Column-level building blocks: pure Spark expressions, no Python UDFs."""

from sessionlake.functions.timeparse import parse_time, time_shape
from sessionlake.functions.useragent import browser, device_type

__all__ = ["parse_time", "time_shape", "device_type", "browser"]
