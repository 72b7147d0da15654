"""DataFrame-to-DataFrame operators.  Reading and writing stay in ``adfunnel.sources``."""
