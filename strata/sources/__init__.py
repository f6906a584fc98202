"""Readers and writers of the lake's layers, and the HTTP sources that feed bronze."""
