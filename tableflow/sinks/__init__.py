"""Writers: files, databases, keyed stores and caller-supplied row writers.

Every writer takes a save mode: ``errorifexists`` (the default: fail if the
target exists and leave it unchanged), ``overwrite`` or ``append``.
"""
