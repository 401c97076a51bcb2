"""Data quality reports on missing, late, duplicate or anomalous records in the feed and tables."""
