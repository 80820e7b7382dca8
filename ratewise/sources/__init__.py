"""Readers: billing tables, usage lines, configs, file listings, job XML, JDBC."""
