"""DataFrame -> DataFrame operators: profiles, labels, sampling, features,
naive Bayes statistics, metrics and page extraction."""
