"""The jobs of the package, as DataFrame-to-DataFrame functions over a dict of tables."""
