"""Reports for the two dashboards, plus additional analyses.

The dashboards look alike but define directors, seasons, sequels and filters differently, so similarly
named reports in `star` and `view` return different results.
"""
