"""Readers and writers for feeds, landed files, versioned tables and temporary storage."""
