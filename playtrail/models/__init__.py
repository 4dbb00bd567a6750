"""Models trained on listening histories."""
