"""Forecast steel output and raw-material demand from spreadsheet data with Apache Spark."""
