"""Jobs that profile the feeds and the labelled history."""
