"""Models trained on windowed data. Spark extracts features from the samples and trains on the full dataset."""
