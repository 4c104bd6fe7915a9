"""Readers and writers for CSV reports, stored tables, named text files and JDBC."""
