"""Star schema reports, filtered by a selection of types, release years and ratings.

The director column is treated as a single value, even if it lists several people. `Unknown` and
`International` are counted like any other value. TV shows without a season count default to one season.
"""
