"""Outputs: the cleaned trip table, the processed-file set and CSV result files."""
