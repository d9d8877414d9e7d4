"""Structured Streaming jobs: landed files are read as streams with declared
schemas, progress lives in a checkpoint, and every micro-batch writes its
output under its own ``batch_id`` partition, so a batch replayed after a
restart replaces its earlier attempt instead of adding to it."""
