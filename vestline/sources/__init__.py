"""Data sources and sinks: inboxes, file formats, table directories and the store."""
