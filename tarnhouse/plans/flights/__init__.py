"""Tables, analytics and models built from flight reports."""
