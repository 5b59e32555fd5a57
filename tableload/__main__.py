"""``python -m tableload ...``: see :mod:`tableload.cli`."""

import sys

from tableload.cli import main

sys.exit(main())
