"""Reports on how thumbnail attributes relate to view counts."""
