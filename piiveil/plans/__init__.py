"""Declarative masking rules and plans: validation, staging, dry runs, real
runs and batches of plans."""
