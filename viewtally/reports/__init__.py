"""Reports on the archive: content, audiences, engagement and label transitions.

Every report aggregates the records first. A window over one contract's days or over a whole daily
series is then bounded by the number of calendar days, regardless of log volume.
"""
