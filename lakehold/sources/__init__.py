"""Readers and writers: landing zones, stored tables, object listings and fetch logs."""
