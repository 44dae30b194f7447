"""Reports for advertisers and publishers."""
