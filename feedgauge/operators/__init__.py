"""DataFrame-to-DataFrame transformations.

Operators do not write output tables. Some checkpoint an intermediate aggregate to the shared
directory so that the events are scanned only once.
"""
