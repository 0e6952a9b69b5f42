"""Spark analytics for wiki page-view dumps and network packet captures.

Page-view dumps become typed daily and hourly tables with per-wiki totals;
packet captures become packet tables from which addresses are listed,
counted and paired with protocols. Every operator takes and returns Spark
DataFrames, so the work is planned by Catalyst and spread over the cluster.
"""

__version__ = "0.1.0"
