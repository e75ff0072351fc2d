"""Job entry points that publish their results to an output directory.

Each job writes only to fixed paths in that directory, and a rerun overwrites them.
"""
