"""Jobs that join the offer catalog with exposures and purchases."""
