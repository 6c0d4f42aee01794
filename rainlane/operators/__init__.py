"""Generic ``DataFrame`` operators with no road or weather domain logic."""
