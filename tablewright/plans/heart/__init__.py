"""Heart exams: exercise tests from clinic export files, cleaned and used to predict disease."""
