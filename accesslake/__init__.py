"""Spark-native analytics for web-server access logs.

Raw Combined Log Format lines become a de-duplicated, day-partitioned log table
with request parts, timestamps and a device class per request; malformed lines
are set aside as rejects; reports rank client addresses and device classes per
day and per week. Every step is a lazy DataFrame transformation built from
Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
