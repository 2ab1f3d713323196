"""Reports on data quality, activity, grades, questions and cheating."""
