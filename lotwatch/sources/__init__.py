"""Readers and writers for input tables, delimited sheets and append-only stores."""
