"""Named jobs: load the tables of a folder, run an operator with its arguments."""
