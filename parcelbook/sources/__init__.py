"""Data sources: the landing zone, the marketplace databases and the ERP feeds."""
