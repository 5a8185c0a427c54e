"""Readers for stored tables and landed text files, and writers for reports and tables."""
