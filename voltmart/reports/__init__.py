"""The six standard analyses, the chart tables derived from them, and rollups with subtotals."""
