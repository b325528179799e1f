"""Models trained on the log and its metrics, each using a chronological train/test split."""
