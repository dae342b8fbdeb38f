"""Table, document and folder sources, and the batch-committed store."""
