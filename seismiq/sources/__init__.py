"""Readers and writers: table folders, topic envelopes, feed URLs and JDBC."""
