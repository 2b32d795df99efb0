"""Collections of indicator values by country and year, and the log of calls that import, read and delete them."""
