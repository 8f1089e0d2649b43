"""Dashboard panel queries over the window statistics table."""
