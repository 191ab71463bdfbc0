"""Data quality checks that diagnose problems in the inputs and the forecast."""
