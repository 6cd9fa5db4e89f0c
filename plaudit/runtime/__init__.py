"""Shared runtime utilities: file system access, scratch storage, size estimates and Arrow batches."""
