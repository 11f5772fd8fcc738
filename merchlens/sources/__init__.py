"""Readers, writers and the temp-view catalog."""
