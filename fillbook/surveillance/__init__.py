"""Trade surveillance signals and investigation tools for the compliance team."""
