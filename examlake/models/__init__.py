"""Statistical models of students, questions and sessions."""
