"""Readers and writers: landed feeds, CSV files, JDBC tables and the catalog warehouse."""
