"""Cricket statistics computed from the curated tables and the star schema."""
