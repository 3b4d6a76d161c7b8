"""The six dimensions of the star schema."""
