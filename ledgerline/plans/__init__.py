"""Named jobs over the spend tables: each takes a session and a table folder and returns a DataFrame."""
