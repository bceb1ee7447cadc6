"""Models trained and applied with Spark, and pluggable text models."""
