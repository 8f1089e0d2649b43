"""Jobs that validate and maintain the list of locations."""
