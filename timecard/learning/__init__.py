"""Features, the project classifier, its evaluation, and model publishing."""
