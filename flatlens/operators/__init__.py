"""DataFrame-to-DataFrame transformations, independent of file and directory layout."""
