"""Read-only analytics, implemented as DataFrame transformations.

Currency is treated as a label; no currency conversion is applied.
"""
