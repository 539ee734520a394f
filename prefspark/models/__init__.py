"""Two tree ensembles for predicting likes, with their training and validation code."""
