"""End-to-end jobs: the medallion layers, exploration, training and scoring."""
