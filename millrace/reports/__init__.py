"""Domain reports: DataFrame in, DataFrame out.

Inputs are parsed tables from ``millrace.sources``; they may still hold
copies of re-delivered lines.  Reports that count lines drop copies on the
line key after projecting the few columns they need; reports built only on
distinct counts, minimums or sets skip that shuffle because copies cannot
change them.
"""
