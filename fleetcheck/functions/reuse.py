"""Reuse of frames derived from one input frame."""

from __future__ import annotations

import functools
import weakref


def per_input(fn):
    """Build `fn(df, *args)` once per input frame and arguments.

    DataFrames are immutable, so the frame derived from one input is always
    the same plan.  Many checks start from the same pivots, scopes and
    lookups; handing them one built object spares the driver rebuilding it
    (every column expression is a call into the JVM) and gives Spark
    identical subplans, whose exchanges it runs once.  Entries are dropped
    with the input frame.
    """
    built: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()

    @functools.wraps(fn)
    def wrapper(df, *args):
        per = built.setdefault(df, {})
        if args not in per:
            per[args] = fn(df, *args)
        return per[args]
    return wrapper
