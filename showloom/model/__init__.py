"""Tables derived from the raw catalogue: staging, the star schema and its denormalized view."""
