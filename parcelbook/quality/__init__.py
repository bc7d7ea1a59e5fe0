"""Data quality audits of the sources and of records that loads drop, merge or miss."""
