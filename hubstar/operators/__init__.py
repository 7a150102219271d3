"""Generic DataFrame operators: nested-to-flat reshaping, latest-row selection,
graph algorithms, exact stratified sampling and similarity search."""
