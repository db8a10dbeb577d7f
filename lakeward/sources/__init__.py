"""Readers and writers for the lake's files, streams and result tables."""
