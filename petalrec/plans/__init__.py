"""Named jobs: each reads the shop tables from a folder and returns a DataFrame."""
