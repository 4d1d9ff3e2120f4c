"""Stock report analyses: valuation, distribution and movement."""
