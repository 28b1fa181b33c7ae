"""DataFrame operators that Spark lacks, and skew-resistant versions of those it provides."""
