"""Jobs that compose the operators and write their results. Each job takes an output folder."""
