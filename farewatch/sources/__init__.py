"""Readers of stored tables and message dumps, and message publishing."""
