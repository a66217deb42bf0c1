"""Reports on engagements, support tickets and line items."""
