"""Reports on viewer engagement with thumbnails."""
