"""A binary classifier: training, evaluation, experiment tracking and scoring."""
