"""Readers and writers for logs, CSV deliveries, stored tables and intermediate results."""
