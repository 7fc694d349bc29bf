"""CLI entry point for `python -m ridgepole` and `spark-submit`."""

import sys

from ridgepole.cli import main

sys.exit(main())
