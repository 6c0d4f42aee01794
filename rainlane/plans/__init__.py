"""Traffic and weather batch jobs built from the operators."""
