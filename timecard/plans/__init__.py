"""Composite plans: each public function takes (spark, base folder) and returns a DataFrame."""
