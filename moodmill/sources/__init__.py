"""Readers and writers for declared tables, CSV exports, persisted state and batch stores."""
