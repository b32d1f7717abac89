"""Readers and writers for landed files, stored tables, the forecast API and relational databases."""
