"""JSON Lines import and export: validation, typed loading, schema discovery and storage."""
