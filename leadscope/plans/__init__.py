"""Report queries built from the operators: broadcast response, leads,
folders, deliveries, sales, identity groups and the scheduled refresh."""
