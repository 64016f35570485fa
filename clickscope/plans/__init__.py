"""Jobs: each function reads the dataset folder it is given and returns the
result DataFrame of one analytic, composed from the operators."""
