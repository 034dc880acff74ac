"""DataFrame-to-DataFrame transformations, independent of storage paths and pipeline runs."""
