"""storlens: Spark-native file-inventory analytics.

Raw stat rows landed by per-host scanners become dated, hashed file
inventories; duplicate files are found with a size / sampled-hash / digest
funnel; reports on storage use by owner, extension, directory and date,
change tracking between scans, and streaming views of file-change events all
run as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
