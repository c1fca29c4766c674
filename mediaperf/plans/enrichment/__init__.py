"""Transform raw listing files into video records enriched with thumbnail analysis."""
