"""Analysis of the factors that drive house sale prices."""
