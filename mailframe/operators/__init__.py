"""DataFrame transformations for mail data. None of them modifies a store."""
