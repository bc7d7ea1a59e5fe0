"""Change history rebuilt from landing zone records, since current-state tables keep only the latest version."""
