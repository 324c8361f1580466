"""Entry point for `python -m pricelens` and spark-submit."""

import sys

from pricelens.cli import main

sys.exit(main())
