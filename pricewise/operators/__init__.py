"""DataFrame operators: versions, preparation, models, evaluation and profiles."""
