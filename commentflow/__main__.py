"""``python -m commentflow``: see :mod:`commentflow.cli`."""

import sys

from commentflow.cli import main

sys.exit(main())
