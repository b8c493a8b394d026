"""Default parameters of the jobs.

Operators never read the clock; a job evaluated "now" takes ``as_of``. The
default moment lies inside the period the stored data covers.
"""

from datetime import datetime

DEFAULT_AS_OF = datetime(2026, 3, 15, 12, 0, 0)
