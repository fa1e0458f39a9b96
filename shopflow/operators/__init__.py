"""DataFrame -> DataFrame operators. Each takes its input DataFrame and keyword parameters."""
