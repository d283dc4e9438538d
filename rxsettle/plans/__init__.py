"""Jobs and reports by business area. Each takes a session and a ``Source`` and returns a DataFrame."""
