"""Table operators of the click-analytics pipeline."""
