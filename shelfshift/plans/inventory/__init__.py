"""Current and historical stock levels by warehouse."""
