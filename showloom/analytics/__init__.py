"""Advanced analytics on the raw catalogue: graph analysis, sketches, classification and similarity.

People are the distinct entries in a row's director and cast lists, excluding `Unknown`. Names are matched exactly.
"""
