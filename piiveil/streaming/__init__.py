"""Structured Streaming jobs: tables are read as streams in stored order,
progress lives in a checkpoint, and every sink is exactly-once, so a restart
after a stop neither loses nor repeats output."""
