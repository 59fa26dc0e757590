"""Jobs that train, compare, audit and apply the risk classifiers."""
