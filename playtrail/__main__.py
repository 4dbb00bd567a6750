"""Entry point for ``python -m playtrail`` and ``spark-submit``."""

import sys

from playtrail.cli import main

sys.exit(main())
