"""DataFrame -> DataFrame operators of the scorecard workflow."""
