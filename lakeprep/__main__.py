"""Entry point for ``python -m lakeprep``."""

import sys

from lakeprep.cli import main

sys.exit(main())
