"""Readers and writers for raw extracts, typed readings, exports and stored tables."""
