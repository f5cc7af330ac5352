"""Readers and writers: declared input schemas, drug XML, CSV exchange."""
