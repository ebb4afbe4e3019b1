"""Writers of published and incrementally maintained tables."""
