"""Loading and maintenance of the document collection."""
