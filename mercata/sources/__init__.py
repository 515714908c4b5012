"""Source specifications, raw readers, landed files and stored tables."""
