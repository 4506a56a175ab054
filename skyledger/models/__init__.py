"""Models trained on observations. Training and scoring both run on Spark over the full dataset."""
