"""Machine learning jobs on play data. Their outputs are estimates rather than exact results."""
