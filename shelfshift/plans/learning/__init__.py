"""Models trained on the rosters, the stock feed and the request log."""
