"""Spark-native analytics for network exposure findings.

Scanner output (nmap XML, Nuclei JSON) and canonical events from integrations are
normalised into one event model, appended to a history table, merged into a
current-state snapshot and answered with key-risk-indicator reports.
"""

__version__ = "0.1.0"
