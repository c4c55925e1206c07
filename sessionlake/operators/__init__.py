"""DataFrame -> DataFrame operators; no I/O here."""
