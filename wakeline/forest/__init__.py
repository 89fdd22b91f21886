"""Random cut forest sampling, training, persistence and scoring."""
