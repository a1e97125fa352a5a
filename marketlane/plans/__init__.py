"""Jobs: each reads the tables under a root folder and runs one operator chain."""
