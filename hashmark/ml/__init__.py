"""The points model: preprocessing, gradient boosting, scoring and hyperparameter search."""
