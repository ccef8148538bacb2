"""DataFrame -> DataFrame operators. Grouping keys are parameters, so the same
feature code serves workers, forecast horizons, uploads and hours."""
