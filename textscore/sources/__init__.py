"""Data sources and sinks: tables, CSV files, logs, the message table and saved models."""
