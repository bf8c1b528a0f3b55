"""Table schemas, batch and stream readers, and the writable store."""
