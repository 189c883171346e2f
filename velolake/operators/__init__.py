"""DataFrame-to-DataFrame operators over trip rows, usable with ``df.transform``."""
