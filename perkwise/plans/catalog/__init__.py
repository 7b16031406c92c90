"""Jobs over the offer catalog and its delivered files."""
