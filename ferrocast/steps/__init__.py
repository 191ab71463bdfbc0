"""Individual build steps, for tracing a value's lineage or finding where a row is dropped."""
