"""Event analytics for online multiple-choice tests, on Apache Spark."""
