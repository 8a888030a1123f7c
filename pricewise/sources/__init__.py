"""Inputs and outputs: Parquet tables, CSV files and CSV line tables, prediction sinks."""
