"""Reading tables with declared schemas and the classifier's text records."""
