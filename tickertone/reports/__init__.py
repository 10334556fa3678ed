"""Data quality checks and chart datasets. Rendering is left to downstream tools."""
