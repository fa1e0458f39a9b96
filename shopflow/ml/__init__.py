"""Feature pipelines, evaluation and model fitting for the labeled page classifier."""
