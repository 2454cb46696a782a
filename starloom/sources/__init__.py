"""Readers and writers: tables, files, staging loads and JDBC."""
