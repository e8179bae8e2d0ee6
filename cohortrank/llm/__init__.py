"""Jobs that prepare text tables for language-model training."""

import sys

from cohortrank.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
