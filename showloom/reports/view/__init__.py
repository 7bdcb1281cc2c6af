"""Reports on the wide view.

Each report applies either a selection's type and genre filters, its year filter, or no filter; never both.
Co-directors are counted separately. TV shows without a season count are excluded.
"""
