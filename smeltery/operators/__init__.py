"""Generic DataFrame operators that take column names and contain no customer or data lake logic."""
