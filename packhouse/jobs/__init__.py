"""Batch jobs that persist results to an output directory. Each can be safely interrupted and rerun at any point."""
