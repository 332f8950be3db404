"""Models trained on relevance labels, build history and working extraction rules."""
