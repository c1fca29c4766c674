SELECT * EXCLUDE (id) FROM features
