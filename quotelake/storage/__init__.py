"""Table storage: input datasets, the data lake, and scratch space in the shared folder."""
