"""Employee shift rosters and scheduling rule validation."""
