"""Warehouse layer names. Each layer is a directory of tables."""

# Raw inputs, as loaded or merged.
RAW = "RAW"
# Rejected records, with the rejection reason.
QUARANTINE = "QUARANTINE"
# Cleaned inputs.
SILVER = "SLV"
# Forecasts and fitted models.
GOLD = "GLD"
# Data marts for reporting tools and end users.
MARTS = "MARTS"
