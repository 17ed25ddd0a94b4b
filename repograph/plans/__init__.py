"""End-to-end batch jobs and folder-level entry points."""
