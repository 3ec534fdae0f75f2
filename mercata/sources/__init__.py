"""Readers and writers: raw tables, files, catalog tables, JDBC and topics."""
