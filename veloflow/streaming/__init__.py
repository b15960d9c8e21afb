"""Structured Streaming jobs over staged trip files arriving in a folder."""
