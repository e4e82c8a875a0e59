"""Schemas, readers, CSV I/O and versioned table storage."""
