"""Training-corpus operators: scoring, counting, matching, deduplicating and mixing documents."""

import sys

from quotewise.models import ship

# Executors run this package's functions without having it installed.
ship(sys.modules[__name__])
