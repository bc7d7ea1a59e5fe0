"""Load logic expressed as DataFrame transformations. This package does not write data."""
